SELECT id, artist, played_at,
    strftime(timezone('UTC', min(played_at) OVER in_session), '%Y-%m-%d %H:%M:%S') AS session_id,
    session_no, row_number() OVER in_session AS play_no
FROM (${artist_session_plays})
WINDOW in_session AS (PARTITION BY artist, session_no ORDER BY played_at, id)
UNION ALL BY NAME
SELECT id, artist, played_at FROM tracks WHERE played_at IS NULL
