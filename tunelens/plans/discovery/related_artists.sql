WITH heard AS (
    SELECT listener, session_no, artist, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (${listener_session_plays}) WHERE artist IS NOT NULL GROUP BY 1, 2, 3
), pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b USING (listener, session_no)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist,
    row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist)::INT AS position,
    related_artist, shared_sessions, similarity
FROM pairs
QUALIFY position <= 8
