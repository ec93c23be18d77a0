SELECT log_partition, lag(log_offset) OVER in_order + 1 AS first_missing,
    log_offset - 1 AS last_missing, log_offset - lag(log_offset) OVER in_order - 1 AS missing,
    lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM play_messages
WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset, message_id)
QUALIFY missing > 0
