SELECT id, track_name, artist, valence::DOUBLE AS valence, energy::DOUBLE AS energy,
    danceability::DOUBLE AS danceability, tempo::DOUBLE AS tempo, ${mood_label} AS mood_label
FROM (SELECT id, track_name, artist FROM tracks WHERE ${has_default_scores})
JOIN song_features USING (track_name, artist)
WHERE valence IS NOT NULL AND NOT ${has_default_scores}
