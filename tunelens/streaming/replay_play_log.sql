SELECT message_id, listener, track_id, track_name, artist, album, duration_ms, played_at, source,
    valence, energy, danceability, tempo,
    CASE WHEN coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_time > 1800, true)
        THEN strftime(timezone('UTC', played_at), '%Y-%m-%d %H:%M:%S') END AS session_id,
    ${mood_label} AS mood_label
FROM (${decoded_messages})
WINDOW in_time AS (PARTITION BY artist ORDER BY played_at, message_id)
