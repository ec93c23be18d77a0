WITH polls AS (
    SELECT listener, poll_ts, item.artists[1].name AS artist,
        lead(poll_ts) OVER in_time AS next_ts,
        lead(is_playing AND item.id IS NOT NULL) OVER in_time AS moved_on
    FROM (SELECT DISTINCT * FROM player_polls)
    WINDOW in_time AS (PARTITION BY listener ORDER BY poll_ts)
)
SELECT opening.artist, count(*) AS spans,
    count(*) FILTER (closing.moved_on AND completion < 0.5) AS skips,
    skips / count(*) AS skip_rate, avg(completion) AS avg_completion
FROM (${listening_spans}) AS span
JOIN polls AS opening ON opening.listener = span.listener AND opening.poll_ts = started_at
JOIN polls AS closing ON closing.listener = span.listener AND closing.poll_ts = ended_at
WHERE opening.artist IS NOT NULL AND completion IS NOT NULL
    AND epoch_us(closing.next_ts) - epoch_us(ended_at) <= 90000000
GROUP BY opening.artist
