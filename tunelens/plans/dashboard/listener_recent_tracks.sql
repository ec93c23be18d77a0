SELECT listener,
    row_number() OVER (PARTITION BY listener ORDER BY played_at DESC, id DESC)::INT AS position,
    id, played_at, track_name, artist, album, source, ${mood_label} AS mood_label
FROM tracks
WHERE listener IS NOT NULL AND played_at IS NOT NULL
QUALIFY position <= 20
