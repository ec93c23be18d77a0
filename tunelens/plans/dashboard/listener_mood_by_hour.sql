WITH plays AS (
    SELECT listener, hour(${local_play_time})::INT AS local_hour, ${mood_label} AS mood, valence
    FROM tracks WHERE listener IS NOT NULL AND played_at IS NOT NULL
)
SELECT listener, coalesce(local_hour, -1) AS hour, coalesce(mood, 'All') AS mood_label,
    count(*) AS plays, avg(valence) AS avg_valence
FROM plays
GROUP BY listener, CUBE (local_hour, mood)
