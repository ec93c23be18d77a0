WITH neighbours AS (
    SELECT artist AS origin, lead(artist) OVER in_session AS target
    FROM (${listener_session_plays})
    WINDOW in_session AS (PARTITION BY listener, session_no ORDER BY played_at, id)
)
SELECT origin, target, count(*) AS steps FROM neighbours WHERE origin <> target GROUP BY ALL
