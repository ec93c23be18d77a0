WITH plays AS (
    SELECT *, ${mood_label} AS mood,
        count(*) OVER (PARTITION BY artist, session_no, mood) AS mood_plays
    FROM (${artist_session_plays})
)
SELECT artist, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
    count(DISTINCT listener) AS listeners, avg(valence) AS avg_valence,
    last(mood ORDER BY mood_plays, mood) AS dominant_mood
FROM plays
GROUP BY artist, session_no
