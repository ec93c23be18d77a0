WITH credits AS (
    SELECT listener, track.id AS track_id, unnest(track.artists).name AS artist,
        generate_subscripts(track.artists, 1) AS place
    FROM (${polled_tracks})
)
SELECT artist, count(DISTINCT track_id) FILTER (place = 1) AS lead_tracks,
    count(DISTINCT track_id) FILTER (place > 1) AS guest_tracks,
    count(DISTINCT listener) AS listeners
FROM credits
WHERE track_id IS NOT NULL AND artist IS NOT NULL
GROUP BY artist
