WITH flagged AS (
    SELECT *, coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_time > 1800, true) AS opens
    FROM (${decoded_messages}) WHERE listener IS NOT NULL AND NOT is_late
    WINDOW in_time AS (PARTITION BY listener ORDER BY played_at, message_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY listener ORDER BY played_at) AS session_no
    FROM flagged
)
SELECT listener, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
    count(DISTINCT artist) AS unique_artists
FROM numbered
GROUP BY listener, session_no
HAVING (SELECT epoch_us(max(appended_at)) FROM play_messages) - epoch_us(session_end) > 5400000000
