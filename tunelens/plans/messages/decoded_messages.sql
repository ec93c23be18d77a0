-- Every message with its decoded fields. Before trailing text, objects may nest three deep.
WITH headed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value ELSE regexp_extract(value,
        '^\s*\{(?:[^{}"]|"(?:[^"\\]|\\.)*"'
        || '|\{(?:[^{}"]|"(?:[^"\\]|\\.)*"'
        || '|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*\})*\}') END AS head
    FROM play_messages
), objects AS (
    SELECT * EXCLUDE (head), CASE WHEN ${is_json_object} THEN head::JSON END AS doc FROM headed
), fields AS (
    SELECT *, doc IS NOT NULL AS readable,
        doc ->> 'track_id' AS track_id, doc ->> 'track_name' AS track_name,
        doc ->> 'artist' AS artist, doc ->> 'album' AS album, doc ->> 'source' AS source,
        CASE WHEN json_type(doc, 'duration_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'duration_ms' AS BIGINT) END AS duration_ms,
        TRY_CAST((doc -> 'timestamp')::VARCHAR AS DOUBLE) AS seconds,
        TRY_CAST((doc -> 'valence')::VARCHAR AS FLOAT) AS valence,
        TRY_CAST((doc -> 'energy')::VARCHAR AS FLOAT) AS energy,
        TRY_CAST((doc -> 'danceability')::VARCHAR AS FLOAT) AS danceability,
        TRY_CAST((doc -> 'tempo')::VARCHAR AS FLOAT) AS tempo
    FROM objects
)
SELECT *,
    CASE WHEN trunc(seconds) BETWEEN -62135596800 AND 253402300799
        THEN timezone('UTC', make_timestamp(trunc(seconds)::BIGINT * 1000000)) END AS played_at,
    epoch_us(appended_at) - epoch_us(played_at) > 3600000000 AS is_late
FROM fields
