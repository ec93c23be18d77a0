SELECT id, listener, track_id, played_at, source, track_name, artist,
    if(played_at IS NULL, 1, count(*) OVER same_play) AS copies
FROM tracks
WINDOW same_play AS (PARTITION BY listener, track_id, played_at, source)
QUALIFY played_at IS NULL OR id = min(id) OVER same_play
