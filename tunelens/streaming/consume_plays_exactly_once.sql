SELECT log_partition, count(*) AS stored_rows, count(DISTINCT log_offset) AS stored_offsets,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(played_at) AS dated_rows, max(played_at) AS last_played_at
FROM (${decoded_messages})
GROUP BY log_partition
