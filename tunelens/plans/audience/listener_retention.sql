WITH plays AS (
    SELECT listener, date_trunc('week', timezone('UTC', played_at))::DATE AS week
    FROM tracks WHERE listener IS NOT NULL AND played_at IS NOT NULL
), members AS (
    SELECT listener, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM plays GROUP BY listener
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT listener) AS listeners, listeners / any_value(cohort_size) AS retention
FROM plays JOIN members USING (listener) GROUP BY 1, 2
