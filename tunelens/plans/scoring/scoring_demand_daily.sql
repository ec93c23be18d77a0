WITH plays AS (
    SELECT timezone('UTC', played_at)::DATE AS day, [track_name, artist] AS song,
        min(day) OVER (PARTITION BY track_name, artist) AS first_day
    FROM tracks WHERE played_at IS NOT NULL AND track_name IS NOT NULL AND artist IS NOT NULL
)
SELECT day, count(*) AS plays, count(DISTINCT song) AS songs,
    count(DISTINCT song) FILTER (day = first_day) AS new_songs,
    1 - new_songs / count(*) AS saved_share
FROM plays GROUP BY day
