WITH RECURSIVE credits AS (
    SELECT line_up, unnest(line_up).name AS artist
    FROM (SELECT DISTINCT track.artists AS line_up FROM (${polled_tracks}))
), links AS (
    SELECT DISTINCT a.artist, b.artist AS partner
    FROM credits AS a JOIN credits AS b USING (line_up) WHERE a.artist <> '' AND b.artist <> ''
), reached(artist, label) AS (
    SELECT artist, artist FROM links
    UNION
    SELECT partner, label FROM reached JOIN links USING (artist) WHERE label < partner
), grouped AS (
    SELECT artist, min(label) AS group_name FROM reached GROUP BY artist
)
SELECT artist, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
    count(*) - 1 AS partners
FROM grouped JOIN links USING (artist)
GROUP BY artist, group_name
