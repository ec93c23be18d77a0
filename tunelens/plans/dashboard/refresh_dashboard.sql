WITH plays AS (
    SELECT *, ${mood_label} AS mood, hour(${local_play_time}) AS local_hour,
        row_number() OVER (ORDER BY played_at DESC NULLS FIRST, id DESC) AS recency
    FROM tracks
), lines(panel, position, label, plays, avg_valence) AS (
    SELECT 'latest_play', recency, track_name, 1, valence FROM plays WHERE recency = 1
    UNION ALL
    SELECT 'recent_tracks', recency, track_name, 1, valence FROM plays WHERE recency <= 20
    UNION ALL
    SELECT 'top_artists', row_number() OVER (ORDER BY count(*) DESC, artist NULLS LAST) AS place,
        artist, count(*), avg(valence)
    FROM plays GROUP BY artist QUALIFY place <= 8
    UNION ALL
    SELECT 'mood_distribution', row_number() OVER (ORDER BY count(*) DESC, mood),
        mood, count(*), avg(valence)
    FROM plays GROUP BY mood
    UNION ALL
    SELECT 'peak_hours', row_number() OVER (ORDER BY local_hour NULLS LAST),
        local_hour::VARCHAR, count(*), avg(valence)
    FROM plays GROUP BY local_hour
    UNION ALL
    SELECT unnest(['overall_stats', 'mood_curve']), 1, NULL, count(*), avg(valence) FROM plays
)
SELECT panel, position::INT AS position, label, plays, avg_valence FROM lines
