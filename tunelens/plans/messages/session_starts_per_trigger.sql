WITH dated AS (
    SELECT *, to_timestamp(floor(epoch(appended_at) / 30) * 30) AS batch_start
    FROM (${decoded_messages}) WHERE played_at IS NOT NULL
)
SELECT message_id, batch_start, artist, played_at,
    CASE WHEN coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_batch > 1800, true)
        THEN strftime(timezone('UTC', played_at), '%Y-%m-%d %H:%M:%S') END AS session_id,
    coalesce(epoch(played_at) - lag(epoch(played_at)) OVER in_log > 1800, true) AS true_start
FROM dated
WINDOW in_batch AS (PARTITION BY batch_start, artist ORDER BY played_at, message_id),
    in_log AS (PARTITION BY artist ORDER BY played_at, message_id)
