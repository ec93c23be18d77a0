SELECT 'table' AS origin, id AS origin_id, listener, track_id, track_name, artist, album,
    duration_ms, played_at, source, valence, energy, danceability, tempo
FROM tracks
UNION ALL
SELECT 'log', message_id, listener, track_id, track_name, artist, album,
    duration_ms, played_at, source, valence, energy, danceability, tempo
FROM (${decoded_messages}) AS m
WHERE played_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM tracks AS t
    WHERE t.played_at = m.played_at AND t.listener IS NOT DISTINCT FROM m.listener
        AND t.track_id IS NOT DISTINCT FROM m.track_id AND t.source IS NOT DISTINCT FROM m.source
)
QUALIFY row_number() OVER (
    PARTITION BY listener, track_id, played_at, source ORDER BY message_id
) = 1
