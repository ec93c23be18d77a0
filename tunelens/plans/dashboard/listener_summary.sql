WITH totals AS (
    SELECT listener, count(*) AS plays, count(DISTINCT artist) AS unique_artists,
        avg(valence) AS avg_valence, avg(energy) AS avg_energy
    FROM tracks WHERE listener IS NOT NULL GROUP BY listener
), peaks AS (
    SELECT listener, hour(${local_play_time})::INT AS peak_hour
    FROM tracks WHERE played_at IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY count(*) DESC, peak_hour) = 1
), lasts AS (
    SELECT listener, played_at AS last_played_at, track_name AS last_track_name
    FROM tracks WHERE played_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY played_at DESC, id DESC) = 1
)
SELECT * FROM totals LEFT JOIN peaks USING (listener) LEFT JOIN lasts USING (listener)
