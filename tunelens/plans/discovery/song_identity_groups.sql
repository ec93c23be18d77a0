WITH RECURSIVE namings AS (
    SELECT DISTINCT track_id, track_name, artist FROM tracks WHERE track_id IS NOT NULL
), links AS (
    SELECT a.track_id, b.track_id AS other_id
    FROM namings AS a JOIN namings AS b USING (track_name, artist)
), reached(track_id, label) AS (
    SELECT track_id, track_id FROM namings
    UNION
    SELECT other_id, label FROM reached JOIN links USING (track_id) WHERE label < other_id
), grouped AS (
    SELECT track_id, min(label) AS canonical_id FROM reached GROUP BY track_id
)
SELECT track_id, canonical_id, count(*) OVER in_group AS group_ids, count(*) AS plays,
    sum(count(*)) OVER in_group::BIGINT AS group_plays
FROM grouped JOIN tracks USING (track_id)
GROUP BY track_id, canonical_id
WINDOW in_group AS (PARTITION BY canonical_id)
