WITH plays AS (
    SELECT message_id, played_at, track_name, artist, valence::DOUBLE AS valence,
        CASE WHEN isfinite(valence) THEN valence::DOUBLE END AS finite_valence,
        ${mood_label} AS mood, hour(${local_play_time}) AS hour,
        CASE WHEN played_at IS NOT NULL
            THEN row_number() OVER (ORDER BY played_at DESC NULLS LAST, message_id DESC)
        END AS recency
    FROM (${decoded_messages})
), lines(panel, position, label, plays, avg_valence) AS (
    SELECT 'latest_play', recency, track_name, 1, valence FROM plays WHERE recency = 1
    UNION ALL
    SELECT 'recent_tracks', recency, track_name, 1, valence FROM plays WHERE recency <= 20
    UNION ALL
    SELECT 'top_artists', row_number() OVER (ORDER BY count(*) DESC, artist NULLS LAST) AS place,
        artist, count(*), avg(finite_valence)
    FROM plays GROUP BY artist QUALIFY place <= 8
    UNION ALL
    SELECT 'mood_distribution', row_number() OVER (ORDER BY count(*) DESC, mood), mood, count(*),
        avg(finite_valence)
    FROM plays GROUP BY mood
    UNION ALL
    SELECT 'peak_hours', row_number() OVER (ORDER BY hour NULLS LAST), hour::VARCHAR, count(*),
        avg(finite_valence)
    FROM plays GROUP BY hour
    UNION ALL
    SELECT 'overall_stats', 1, NULL, count(*), avg(finite_valence) FROM plays
    UNION ALL
    SELECT 'mood_curve', 1, NULL, count(*), avg(finite_valence) FROM plays
)
SELECT * REPLACE (position::INT AS position) FROM lines
