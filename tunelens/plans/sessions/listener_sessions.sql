SELECT listener, session_no, min(played_at) AS session_start, max(played_at) AS session_end,
    count(*) AS plays, count(DISTINCT artist) AS unique_artists,
    first(valence ORDER BY played_at, id) FILTER (valence IS NOT NULL) AS first_valence,
    last(valence ORDER BY played_at, id) FILTER (valence IS NOT NULL) AS last_valence,
    avg(valence) AS avg_valence
FROM (${listener_session_plays})
GROUP BY listener, session_no
