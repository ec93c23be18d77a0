SELECT track_name, artist, count(*) AS plays
FROM tracks ANTI JOIN song_features USING (track_name, artist)
WHERE track_name IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
