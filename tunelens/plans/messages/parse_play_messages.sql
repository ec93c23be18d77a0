SELECT message_id, listener, readable, track_id, track_name, artist, album, duration_ms, played_at,
    source, valence, energy, danceability, tempo
FROM (${decoded_messages})
