WITH objects AS (
    SELECT *, CASE WHEN ${is_json_object} THEN head::JSON END AS doc
    FROM (SELECT *, response AS head FROM mood_answers)
)
SELECT answer_id, track_name, artist,
    coalesce(list_has_all(json_keys(doc), ['valence', 'energy']), false) AS accepted,
    if(accepted, TRY_CAST((doc -> 'valence')::VARCHAR AS FLOAT), 0.5) AS valence,
    if(accepted, TRY_CAST((doc -> 'energy')::VARCHAR AS FLOAT), 0.5) AS energy,
    if(accepted, TRY_CAST((doc -> 'danceability')::VARCHAR AS FLOAT), 0.5) AS danceability,
    if(accepted, TRY_CAST((doc -> 'tempo')::VARCHAR AS FLOAT), 100) AS tempo
FROM objects
