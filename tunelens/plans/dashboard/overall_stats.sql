SELECT count(*) AS total_tracks, count(DISTINCT artist) AS unique_artists,
    avg(valence) AS avg_valence, avg(energy) AS avg_energy,
    CASE WHEN isfinite(avg_valence) THEN printf('%.2f', avg_valence) END AS valence_text,
    CASE WHEN isfinite(avg_energy) THEN printf('%.2f', avg_energy) END AS energy_text
FROM tracks
