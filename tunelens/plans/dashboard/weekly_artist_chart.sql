WITH ranked AS (
    SELECT date_trunc('week', timezone('UTC', played_at))::DATE AS week_start, artist,
        count(*) AS plays,
        row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist) AS place
    FROM tracks WHERE played_at IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2
)
SELECT this.week_start, this.place::INT AS position, this.artist, this.plays,
    earlier.place AS previous_position, coalesce(earlier.plays, 0) AS previous_plays
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.artist = this.artist AND earlier.week_start = this.week_start - 7
WHERE this.place <= 8
