SELECT listener, message_id, played_at, track_name, artist, valence, ${mood_label} AS mood_label
FROM (${decoded_messages})
WHERE listener IS NOT NULL AND played_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listener ORDER BY played_at DESC, message_id DESC) = 1
