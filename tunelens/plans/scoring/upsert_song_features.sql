WITH candidates AS (
    SELECT parsed.* EXCLUDE (answer_id, accepted), answered_at AS scored_at
    FROM (${parse_mood_answers}) AS parsed JOIN mood_answers USING (answer_id, track_name, artist)
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY track_name, artist ORDER BY answered_at DESC, answer_id DESC
    ) = 1
), changes AS (
    SELECT candidates.*, if(known.scored_at IS NULL, 'inserted', 'updated') AS action
    FROM candidates LEFT JOIN song_features AS known USING (track_name, artist)
    WHERE known.scored_at IS NULL OR candidates.scored_at > known.scored_at
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM song_features ANTI JOIN changes USING (track_name, artist)
