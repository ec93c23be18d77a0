SELECT hour(${local_play_time})::INT AS hour, count(*) AS plays,
    avg(valence) FILTER (isfinite(valence)) AS avg_mood
FROM (${decoded_messages})
GROUP BY 1
