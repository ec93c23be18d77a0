WITH scored AS (
    SELECT listener, poll_ts, track_name, artist, scored_at IS NOT NULL AS "matched",
        if("matched", valence, 0.5) AS valence, if("matched", energy, 0.5) AS energy,
        if("matched", danceability, 0.5) AS danceability, if("matched", tempo, 100) AS tempo
    FROM (${current_poll_events}) LEFT JOIN song_features USING (track_name, artist)
)
SELECT *, ${mood_label} AS mood_label FROM scored
