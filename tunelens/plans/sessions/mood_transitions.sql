WITH steps AS (
    SELECT lag(${mood_label}) OVER in_session AS from_mood, ${mood_label} AS to_mood
    FROM (${listener_session_plays})
    WINDOW in_session AS (PARTITION BY listener, session_no ORDER BY played_at, id)
)
SELECT from_mood, to_mood, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_mood) AS probability
FROM steps
WHERE from_mood IS NOT NULL
GROUP BY from_mood, to_mood
