-- Whether `head` is a JSON object. DuckDB alone would let trailing commas pass.
(json_valid(head) AND regexp_matches(head, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(head, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]'))
