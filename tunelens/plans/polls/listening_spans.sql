WITH polls AS (
    SELECT DISTINCT listener, poll_ts, CASE WHEN is_playing THEN item.id END AS track_id,
        item.duration_ms AS duration_ms
    FROM player_polls
), flagged AS (
    SELECT *, (
            track_id = lag(track_id) OVER in_time
            AND epoch_us(poll_ts) - lag(epoch_us(poll_ts)) OVER in_time <= 90000000
        ) IS NOT TRUE AS starts
    FROM polls WINDOW in_time AS (PARTITION BY listener ORDER BY poll_ts)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY listener ORDER BY poll_ts) AS span FROM flagged
), spans AS (
    SELECT listener, min(poll_ts) AS started_at, max(poll_ts) AS ended_at, track_id,
        count(*) AS polls, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 + 30 AS heard_seconds,
        first(duration_ms ORDER BY poll_ts) AS duration
    FROM numbered WHERE track_id IS NOT NULL GROUP BY listener, span, track_id
)
SELECT * EXCLUDE (duration),
    CASE WHEN duration > 0 THEN least(heard_seconds * 1000 / duration, 1) END AS completion
FROM spans
