WITH newest AS (
    SELECT * FROM (${poll_events})
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY poll_ts DESC) = 1
)
SELECT listener, saved_track_id AS previous_track_id,
    if(poll_ts IS NULL, saved_track_id, track_id) AS last_track_id, poll_ts AS last_event_at,
    last_track_id IS DISTINCT FROM previous_track_id AS changed
FROM (${saved_tracks}) FULL JOIN newest USING (listener)
