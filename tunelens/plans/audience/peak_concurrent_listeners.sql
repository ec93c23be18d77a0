WITH sessions AS (
    SELECT min(played_at) AS first_play, max(played_at) AS last_play
    FROM (${listener_session_plays}) GROUP BY listener, session_no
), moments AS (
    SELECT first_play AS moment FROM sessions UNION SELECT last_play FROM sessions
    UNION
    SELECT to_timestamp(86400 * unnest(generate_series(
        ceil(epoch(first_play) / 86400)::BIGINT, floor(epoch(last_play) / 86400)::BIGINT)))
    FROM sessions
), counted AS (
    SELECT moment, count(*) AS under_way, count(*) FILTER (first_play = moment) AS starts
    FROM moments JOIN sessions ON moment BETWEEN first_play AND last_play GROUP BY moment
)
SELECT timezone('UTC', moment)::DATE AS day, sum(starts)::BIGINT AS sessions_started,
    max(under_way) AS peak_listeners, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM counted GROUP BY day
