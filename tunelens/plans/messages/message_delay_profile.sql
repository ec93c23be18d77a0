WITH timed AS (
    SELECT *, (epoch_us(appended_at) - epoch_us(played_at)) / 1e6 AS delay,
        max(played_at) OVER (
            PARTITION BY listener, log_partition ORDER BY log_offset
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM (${decoded_messages})
)
SELECT timezone('UTC', appended_at)::DATE AS day,
    CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'early' WHEN delay <= 30 THEN 'batch'
        WHEN delay <= 1800 THEN 'session' WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day' ELSE 'later' END AS band,
    count(*) AS messages,
    count(*) FILTER (listener IS NOT NULL AND latest_before > played_at) AS out_of_order
FROM timed
GROUP BY 1, 2
