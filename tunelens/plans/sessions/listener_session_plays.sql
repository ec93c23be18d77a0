-- Every dated play of a known listener with the number of that listener's session.
WITH gaps AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER in_time AS gap
    FROM tracks WHERE listener IS NOT NULL AND played_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY listener ORDER BY played_at, id)
)
SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (
        PARTITION BY listener ORDER BY played_at, id
    ) AS session_no
FROM gaps
