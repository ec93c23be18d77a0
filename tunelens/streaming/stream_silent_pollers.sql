WITH polls AS (
    SELECT *, epoch_us(poll_ts) - lag(epoch_us(poll_ts)) OVER (
            PARTITION BY listener ORDER BY poll_ts
        ) AS gap
    FROM (SELECT DISTINCT listener, poll_ts, is_playing FROM player_polls)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 90000000) OVER (PARTITION BY listener ORDER BY poll_ts) AS run
    FROM polls
)
SELECT listener, min(poll_ts) AS running_since, max(poll_ts) AS last_poll_at,
    last(is_playing IS TRUE ORDER BY poll_ts) AS was_playing
FROM numbered GROUP BY listener, run
-- The job waits until a minute after the end of the silence.
HAVING epoch_us(last_poll_at) + 90000000
    <= (SELECT max(epoch_us(poll_ts)) - 60000000 FROM player_polls)
