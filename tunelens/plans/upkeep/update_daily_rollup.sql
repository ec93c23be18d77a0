SELECT timezone('UTC', played_at)::DATE AS day, artist, ${mood_label} AS mood_label,
    count(*) AS plays, count(*) FILTER (isfinite(valence)) AS scored_plays,
    avg(valence) FILTER (isfinite(valence)) AS avg_valence
FROM (${merge_log_into_tracks})
WHERE played_at IS NOT NULL
GROUP BY 1, 2, 3
