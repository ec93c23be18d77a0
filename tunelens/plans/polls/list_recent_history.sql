SELECT DISTINCT listener, poll_ts, place::INT AS position,
    entry.track.name || ' - ' || entry.track.artists[1].name AS line
FROM (SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM history_polls)
WHERE place <= 10 AND line IS NOT NULL
