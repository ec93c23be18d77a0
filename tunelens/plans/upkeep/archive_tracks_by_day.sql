SELECT timezone('UTC', played_at)::DATE AS play_date, count(*) AS plays, min(id) AS first_id,
    max(id) AS last_id, count(DISTINCT listener) AS listeners,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM tracks
GROUP BY 1
