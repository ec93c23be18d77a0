WITH flagged AS (
    SELECT *, coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_time > 1800, true) AS opens
    FROM (${decoded_messages}) WHERE played_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY artist, is_late ORDER BY played_at, message_id)
), started AS (
    SELECT *, max(played_at) FILTER (opens AND NOT is_late) OVER in_time AS session_start
    FROM flagged WINDOW in_time AS (PARTITION BY artist, is_late ORDER BY played_at, message_id)
)
SELECT message_id, artist, played_at, is_late,
    strftime(timezone('UTC', session_start), '%Y-%m-%d %H:%M:%S') AS session_id
FROM started
