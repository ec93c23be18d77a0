WITH plays AS (
    SELECT listener, artist, date_trunc('week', timezone('UTC', played_at))::DATE AS week_start,
        week_start = min(week_start) OVER (PARTITION BY listener, artist) AS is_new
    FROM tracks WHERE listener IS NOT NULL AND artist IS NOT NULL AND played_at IS NOT NULL
)
SELECT listener, week_start, count(*) AS plays, count(DISTINCT artist) AS artists,
    count(DISTINCT artist) FILTER (is_new) AS new_artists, avg(is_new::INT) AS new_share
FROM plays GROUP BY listener, week_start
