WITH scored AS (
    SELECT listener, ${local_play_time}::DATE AS day, valence FROM tracks
    WHERE listener IS NOT NULL AND played_at IS NOT NULL AND valence BETWEEN 0 AND 1
        AND NOT ${has_default_scores}
), days AS (
    SELECT listener, day, count(*) AS plays, avg(valence) AS avg_valence FROM scored GROUP BY ALL
), compared AS (
    SELECT days.*, count(*) AS earlier_plays, avg(earlier.valence) AS usual_valence
    FROM days JOIN scored AS earlier
        ON earlier.listener = days.listener AND days.day - earlier.day BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *, avg_valence - usual_valence AS shift FROM compared
WHERE plays >= 3 AND earlier_plays >= 10 AND abs(shift) >= 0.1
