WITH versions AS (
    SELECT track_name, artist, answered_at, answer_id, valence AS answer_valence
    FROM (${parse_mood_answers}) JOIN mood_answers USING (answer_id, track_name, artist)
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY track_name, artist, answered_at ORDER BY answer_id DESC
    ) = 1
), plays AS (
    SELECT id, played_at, track_name, artist, valence FROM tracks
    WHERE played_at IS NOT NULL AND track_name IS NOT NULL AND artist IS NOT NULL
)
SELECT plays.*, answered_at, answer_id, answer_valence,
    CASE WHEN isfinite(valence) AND isfinite(answer_valence)
        THEN valence - answer_valence::DOUBLE END AS drift
FROM plays ASOF LEFT JOIN versions
    ON plays.track_name = versions.track_name AND plays.artist = versions.artist
    AND played_at >= answered_at
