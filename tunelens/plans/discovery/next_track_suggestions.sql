WITH neighbours AS (
    SELECT track_id, lead(track_id) OVER in_session AS next_track_id
    FROM (${listener_session_plays})
    WINDOW in_session AS (PARTITION BY listener, session_no ORDER BY played_at, id)
), counted AS (
    SELECT *, count(*) AS steps FROM neighbours WHERE track_id <> next_track_id GROUP BY ALL
)
SELECT track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY steps DESC, next_track_id)::INT AS position,
    next_track_id, steps, steps / sum(steps) OVER (PARTITION BY track_id) AS probability
FROM counted
QUALIFY position <= 5
