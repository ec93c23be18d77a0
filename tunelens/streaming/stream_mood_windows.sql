SELECT to_timestamp((floor(epoch(played_at) / 900) - steps_back) * 900) AS window_start,
    count(*) FILTER (NOT is_late) AS plays, count(*) FILTER (is_late) AS late_plays,
    avg(valence) FILTER (NOT is_late AND isfinite(valence)) AS avg_valence,
    avg(energy) FILTER (NOT is_late AND isfinite(energy)) AS avg_energy
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM (${decoded_messages}))
WHERE played_at IS NOT NULL
GROUP BY 1
