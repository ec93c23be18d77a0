SELECT id, row_number() OVER (ORDER BY played_at NULLS LAST, id) AS position,
    ${local_play_time} AS local_time, valence, energy, track_name, artist,
    ${mood_label} AS mood_label
FROM tracks
