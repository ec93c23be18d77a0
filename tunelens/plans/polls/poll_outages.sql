WITH polls AS (
    SELECT listener, poll_ts FROM player_polls UNION SELECT listener, poll_ts FROM history_polls
), gaps AS (
    SELECT listener, lag(poll_ts) OVER (PARTITION BY listener ORDER BY poll_ts) AS gap_start,
        poll_ts AS gap_end
    FROM polls
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 30000000 - 1 AS missed_polls,
    EXISTS (
        SELECT 1 FROM player_polls AS poll
        WHERE poll.listener = gaps.listener AND poll.poll_ts = gap_start AND poll.is_playing
    ) AS was_playing
FROM gaps
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 90000000
