WITH spellings AS (
    SELECT artist, count(*) AS plays FROM tracks WHERE artist IS NOT NULL GROUP BY artist
)
SELECT *, first(artist) OVER same_name AS usual_artist, first(plays) OVER same_name AS usual_plays
FROM spellings
WINDOW same_name AS (
    PARTITION BY lower(upper(nfc_normalize(trim(artist, e' \t\r\n')))) ORDER BY plays DESC, artist
)
QUALIFY artist != usual_artist
