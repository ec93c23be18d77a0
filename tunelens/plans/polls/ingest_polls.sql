WITH newest AS (
    SELECT parsed.*
    FROM (${parse_mood_answers}) AS parsed JOIN mood_answers USING (answer_id)
    QUALIFY row_number() OVER (
        PARTITION BY parsed.track_name, parsed.artist ORDER BY answered_at DESC, answer_id DESC
    ) = 1
)
SELECT listener, poll_ts, track_id, track_name, artist, album, duration_ms, source,
    if(answer_id IS NULL, 0.5, valence)::FLOAT AS valence,
    if(answer_id IS NULL, 0.5, energy)::FLOAT AS energy,
    if(answer_id IS NULL, 0.5, danceability)::FLOAT AS danceability,
    if(answer_id IS NULL, 100, tempo)::FLOAT AS tempo
FROM (${poll_events}) LEFT JOIN newest USING (track_name, artist)
WHERE track_id IS DISTINCT FROM track_before
