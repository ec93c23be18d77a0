WITH outcomes AS (
    SELECT track_name, artist, count(*) AS answers, bool_or(accepted) AS scored
    FROM (${parse_mood_answers}) GROUP BY ALL
)
SELECT track_name, artist, count(*) AS plays, coalesce(answers, 0) AS failed_answers
FROM tracks LEFT JOIN outcomes USING (track_name, artist)
WHERE track_name IS NOT NULL AND artist IS NOT NULL AND scored IS NOT TRUE
GROUP BY ALL
