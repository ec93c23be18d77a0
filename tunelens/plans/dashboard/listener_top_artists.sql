SELECT listener,
    row_number() OVER (
        PARTITION BY listener ORDER BY count(*) DESC, artist NULLS LAST
    )::INT AS position,
    artist, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY listener) AS share
FROM tracks
WHERE listener IS NOT NULL
GROUP BY listener, artist
QUALIFY position <= 8
