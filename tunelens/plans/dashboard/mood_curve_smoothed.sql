SELECT id, listener, played_at, count(*) OVER last_hour AS window_plays,
    avg(valence) OVER last_hour AS smooth_valence, avg(energy) OVER last_hour AS smooth_energy
FROM tracks
WHERE listener IS NOT NULL AND played_at IS NOT NULL
WINDOW last_hour AS (PARTITION BY listener ORDER BY epoch_us(played_at) RANGE 3600000000 PRECEDING)
