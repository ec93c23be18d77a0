WITH combined AS (
    SELECT artist, valence, played_at, false AS is_new FROM tracks
    UNION ALL
    SELECT artist, valence::DOUBLE, date_trunc('second', poll_ts), true FROM (${ingest_polls})
)
SELECT ${mood_label} AS mood_label, count(*) AS plays, count(*) FILTER (is_new) AS new_plays,
    count(DISTINCT artist) AS unique_artists, avg(valence) AS avg_valence,
    max(played_at) AS last_played_at
FROM combined
GROUP BY 1
