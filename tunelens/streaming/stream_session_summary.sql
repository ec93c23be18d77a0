WITH flagged AS (
    SELECT *, coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_time > 1800, true) AS opens
    FROM (${decoded_messages}) WHERE played_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY artist ORDER BY played_at, message_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY artist ORDER BY played_at) AS session_no
    FROM flagged
)
SELECT artist, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
    avg(valence) FILTER (isfinite(valence)) AS avg_valence
FROM numbered
GROUP BY artist, session_no
