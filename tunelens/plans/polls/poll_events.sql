-- The event of every poll that has one, with the track of the listener's event before it.
WITH events AS (
    SELECT * FROM (${current_poll_events} UNION ALL BY NAME ${recent_poll_events})
    QUALIFY row_number() OVER (PARTITION BY listener, poll_ts ORDER BY source) = 1
)
SELECT events.*,
    lag(track_id, 1, saved_track_id) OVER (PARTITION BY listener ORDER BY poll_ts) AS track_before
FROM events LEFT JOIN (${saved_tracks}) USING (listener)
