SELECT DISTINCT listener, poll_ts, item.id AS track_id, item.name AS track_name,
    item.artists[1].name AS artist, item.album.name AS album, item.duration_ms AS duration_ms,
    'currently_playing' AS source
FROM player_polls
WHERE is_playing AND item.album IS NOT NULL AND item.artists[1] IS NOT NULL
