WITH polls AS (
    SELECT listener, poll_ts FROM player_polls UNION SELECT listener, poll_ts FROM history_polls
)
SELECT listener, poll_ts, event.source, event.track_id,
    CASE
        WHEN event.source IS NULL THEN if(newest.source IS NULL, 'nothing', 'stale')
        WHEN event.track_id IS DISTINCT FROM track_before THEN 'published'
        ELSE 'repeat'
    END AS outcome
FROM polls
LEFT JOIN (${poll_events}) AS event USING (listener, poll_ts)
LEFT JOIN (${newest_history_entries}) AS newest USING (listener, poll_ts)
