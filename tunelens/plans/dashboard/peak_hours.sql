SELECT hour(${local_play_time})::INT AS hour, count(*) AS plays, avg(valence) AS avg_mood
FROM tracks
GROUP BY 1
