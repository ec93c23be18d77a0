WITH logged AS (
    SELECT listener, track_id, played_at, source, count(*) AS copies
    FROM (${decoded_messages}) WHERE played_at IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT listener, track_id, played_at, source, count(*) AS copies
    FROM tracks WHERE played_at IS NOT NULL GROUP BY ALL
)
SELECT timezone('UTC', coalesce(l.played_at, k.played_at))::DATE AS day,
    count(l.copies + k.copies) AS in_both,
    count(*) FILTER (k.copies IS NULL) AS log_only,
    count(*) FILTER (l.copies IS NULL) AS table_only,
    coalesce(sum(l.copies - 1), 0)::BIGINT AS extra_messages,
    coalesce(sum(k.copies - 1), 0)::BIGINT AS extra_rows
FROM logged AS l
FULL JOIN kept AS k ON l.played_at = k.played_at AND l.listener IS NOT DISTINCT FROM k.listener
    AND l.track_id IS NOT DISTINCT FROM k.track_id AND l.source IS NOT DISTINCT FROM k.source
GROUP BY 1
