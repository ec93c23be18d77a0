WITH paired AS (
    SELECT id, artist, played_at, lag(played_at) OVER in_time AS prev_played_at
    FROM tracks WINDOW in_time AS (PARTITION BY artist ORDER BY played_at NULLS FIRST, id)
)
SELECT *, (floor(epoch(played_at)) - floor(epoch(prev_played_at))) / 60 AS gap_minutes,
    (prev_played_at IS NULL OR gap_minutes > 30)::INT AS new_session,
    CASE WHEN new_session = 1
        THEN strftime(timezone('UTC', played_at), '%Y-%m-%d %H:%M:%S') END AS session_id
FROM paired
