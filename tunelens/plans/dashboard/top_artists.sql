SELECT row_number() OVER (ORDER BY count(*) DESC, artist NULLS LAST)::INT AS position,
    artist, count(*) AS plays
FROM tracks
GROUP BY artist
QUALIFY position <= 8
