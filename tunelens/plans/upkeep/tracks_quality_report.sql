WITH rules(rule) AS (
    SELECT unnest(['no_listener', 'no_track_id', 'no_time', 'no_name', 'bad_duration', 'bad_source',
        'missing_score', 'score_range', 'tempo_range', 'default_scores'])
)
SELECT rule, count(id) AS bad_rows, count(id) / (SELECT nullif(count(*), 0) FROM tracks) AS share,
    min(id) AS first_id
FROM rules LEFT JOIN tracks ON CASE rule
    WHEN 'no_listener' THEN listener IS NULL
    WHEN 'no_track_id' THEN track_id IS NULL
    WHEN 'no_time' THEN played_at IS NULL
    WHEN 'no_name' THEN coalesce(track_name, '') = '' OR coalesce(artist, '') = ''
    WHEN 'bad_duration' THEN coalesce(duration_ms, 0) <= 0
    WHEN 'bad_source' THEN coalesce(source, '') NOT IN ('currently_playing', 'recently_played')
    WHEN 'missing_score' THEN list_count([valence, energy, danceability, tempo]) < 4
    WHEN 'score_range' THEN least(valence, energy, danceability) < 0
        OR greatest(valence, energy, danceability) > 1
    WHEN 'tempo_range' THEN tempo NOT BETWEEN 60 AND 180
    WHEN 'default_scores' THEN ${has_default_scores}
END
GROUP BY rule
