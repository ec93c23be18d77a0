SELECT track_name, artist, count(*) AS plays, min(valence) AS min_valence,
    median(valence) AS median_valence, max(valence) AS max_valence,
    count(DISTINCT ${mood_label})::INT AS mood_labels
FROM tracks
WHERE track_name IS NOT NULL AND artist IS NOT NULL AND isfinite(valence)
    AND NOT ${has_default_scores}
GROUP BY track_name, artist
HAVING plays >= 2
