SELECT listener, trim(last_track_id, ' ' || chr(9) || chr(10) || chr(13)) AS saved_track_id
FROM poller_state
