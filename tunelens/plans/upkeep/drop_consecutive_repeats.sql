SELECT id, listener, played_at, track_id, track_name, artist
FROM tracks
WHERE listener IS NOT NULL AND played_at IS NOT NULL
QUALIFY track_id IS DISTINCT FROM lag(track_id) OVER (PARTITION BY listener ORDER BY played_at, id)
