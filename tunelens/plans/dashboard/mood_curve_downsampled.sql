WITH points AS (
    SELECT id, played_at, floor(epoch(played_at) / 900)::BIGINT AS bucket,
        CASE WHEN isfinite(valence) THEN valence END AS v,
        CASE WHEN isfinite(energy) THEN energy END AS e
    FROM tracks WHERE played_at IS NOT NULL
)
SELECT to_timestamp(bucket * 900) AS bucket_start, count(*) AS plays,
    first(v ORDER BY played_at, id) FILTER (v IS NOT NULL) AS first_valence,
    last(v ORDER BY played_at, id) FILTER (v IS NOT NULL) AS last_valence,
    min(v) AS min_valence, max(v) AS max_valence, avg(v) AS avg_valence, avg(e) AS avg_energy,
    bucket - lag(bucket) OVER (ORDER BY bucket) - 1 AS empty_before
FROM points
GROUP BY bucket
