WITH panels AS (
    SELECT listener, artist
    FROM tracks WHERE listener IS NOT NULL AND artist IS NOT NULL GROUP BY listener, artist
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY count(*) DESC, artist) <= 8
        AND count(*) OVER (PARTITION BY listener) >= 8
)
SELECT a.listener AS listener_a, b.listener AS listener_b, count(*)::INT AS shared_artists
FROM panels AS a JOIN panels AS b ON a.artist = b.artist AND a.listener < b.listener
GROUP BY 1, 2
HAVING count(*) >= 6
