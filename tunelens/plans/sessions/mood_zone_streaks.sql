WITH zoned AS (
    SELECT *, CASE WHEN valence BETWEEN 0.7::DOUBLE AND 1 THEN 'happy'
            WHEN valence BETWEEN 0 AND 0.3::DOUBLE THEN 'sad' END AS zone
    FROM tracks WHERE listener IS NOT NULL AND played_at IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY listener ORDER BY played_at, id)
            - row_number() OVER (PARTITION BY listener, zone ORDER BY played_at, id) AS island
    FROM zoned
), runs AS (
    SELECT listener, zone, island, count(*) AS size, min(played_at) AS started_at,
        max(played_at) AS ended_at
    FROM islands WHERE zone IS NOT NULL GROUP BY ALL
)
SELECT listener, zone, count(*) OVER in_zone AS streaks, sum(size) OVER in_zone::BIGINT AS plays,
    size AS longest, started_at, ended_at
FROM runs
WINDOW in_zone AS (PARTITION BY listener, zone)
QUALIFY row_number() OVER (PARTITION BY listener, zone ORDER BY size DESC, island) = 1
