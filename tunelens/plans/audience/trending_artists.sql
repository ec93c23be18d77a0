WITH audiences AS (
    SELECT timezone('UTC', played_at)::DATE AS day, artist, count(DISTINCT listener) AS listeners
    FROM tracks WHERE listener IS NOT NULL AND artist IS NOT NULL AND played_at IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT today.*, coalesce(sum(earlier.listeners), 0) / 7 AS usual_listeners
    FROM audiences AS today
    LEFT JOIN audiences AS earlier
        ON earlier.artist = today.artist AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY ALL
), rising AS (
    SELECT *, (listeners - usual_listeners) / sqrt(usual_listeners + 1) AS surge
    FROM compared WHERE listeners > usual_listeners
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY surge DESC, artist))::INT AS position,
    artist, listeners, usual_listeners, surge
FROM rising QUALIFY position <= 8
