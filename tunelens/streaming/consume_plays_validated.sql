SELECT message_id,
    CASE
        WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT readable THEN 'unreadable'
        WHEN list_count([duration_ms, seconds, valence, energy, danceability, tempo]) < list_count(
            doc ->> ['duration_ms', 'timestamp', 'valence', 'energy', 'danceability', 'tempo']
        ) THEN 'wrong_type'
        WHEN played_at IS NULL THEN 'no_time'
        WHEN length(track_id) > 100 OR length(source) > 50
            OR greatest(length(track_name), length(artist), length(album)) > 500
            OR duration_ms NOT BETWEEN -2147483648 AND 2147483647 THEN 'too_large'
        ELSE 'accepted'
    END AS status,
    played_at, CASE WHEN status <> 'accepted' THEN value END AS raw_value
FROM (${decoded_messages})
