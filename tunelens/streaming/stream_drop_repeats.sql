SELECT listener, poll_ts, track_id, lag(track_id, 1, saved_track_id) OVER in_time AS previous_track_id
FROM (${current_poll_events}) LEFT JOIN (${saved_tracks}) USING (listener)
WINDOW in_time AS (PARTITION BY listener ORDER BY poll_ts)
QUALIFY track_id IS DISTINCT FROM previous_track_id
