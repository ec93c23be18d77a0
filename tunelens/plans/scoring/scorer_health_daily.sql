WITH answers AS (
    SELECT answered_at, response, accepted AS ok, valence, energy, danceability, tempo
    FROM (${parse_mood_answers}) JOIN mood_answers USING (answer_id)
)
SELECT timezone('UTC', answered_at)::DATE AS day, count(*) AS answers,
    count(*) FILTER (response IS NULL) AS failed_calls,
    count(response) FILTER (NOT ok) AS rejected,
    count(*) FILTER (ok) AS accepted,
    count(*) FILTER (ok AND list_count([valence, energy, danceability, tempo]) < 4) AS incomplete,
    count(*) FILTER (ok AND NOT (
        valence BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1 AND danceability BETWEEN 0 AND 1
        AND tempo BETWEEN 60 AND 180
    )) AS out_of_range,
    (failed_calls + rejected) / count(*) AS fallback_rate
FROM answers
GROUP BY 1
