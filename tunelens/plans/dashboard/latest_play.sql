WITH newest AS (
    SELECT *, ${mood_label} AS label
    FROM tracks
    ORDER BY played_at DESC NULLS FIRST, id DESC
    LIMIT 1
), markers(label, marker) AS (
    VALUES ('Happy', '🟡'), ('Positive', '🟢'), ('Neutral', '🔵'), ('Melancholic', '🟠'), ('Sad', '🔴')
)
SELECT id, played_at, left(track_name, 30) AS track, left(artist, 25) AS artist,
    marker || ' ' || label AS mood,
    CASE WHEN isfinite(valence) THEN printf('%.2f', valence) END AS valence_text
FROM newest JOIN markers USING (label)
