-- The usable, well-timed first entry of every history poll, however old.
SELECT DISTINCT listener, poll_ts, entry.track.id AS track_id, entry.track.name AS track_name,
    entry.track.artists[1].name AS artist, entry.track.album.name AS album,
    entry.track.duration_ms AS duration_ms, 'recently_played' AS source,
    ${entry_time} AS true_played_at,
    (epoch_us(poll_ts) - epoch_us(true_played_at)) / 6e7 AS minutes_ago
FROM (SELECT listener, poll_ts, items[1] AS entry FROM history_polls)
WHERE entry.track.album IS NOT NULL AND entry.track.artists[1] IS NOT NULL
    AND true_played_at IS NOT NULL
