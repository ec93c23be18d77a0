CASE WHEN regexp_full_match(entry.played_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}Z')
    AND entry.played_at NOT LIKE '0000%' THEN TRY_CAST(entry.played_at AS TIMESTAMPTZ) END
