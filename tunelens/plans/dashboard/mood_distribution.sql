WITH moods AS (
    SELECT ${mood_label} AS mood_label, count(*) AS plays FROM tracks GROUP BY 1
), colours(mood_label, colour) AS (
    VALUES ('Happy', '#FFD700'), ('Positive', '#1DB954'), ('Neutral', '#4A90D9'),
        ('Melancholic', '#FF8C00'), ('Sad', '#E74C3C')
)
SELECT mood_label, row_number() OVER (ORDER BY plays DESC, mood_label)::INT AS position, plays,
    plays / sum(plays) OVER () AS share, colour
FROM moods JOIN colours USING (mood_label)
