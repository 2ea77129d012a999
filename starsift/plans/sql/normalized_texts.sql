-- uses: raw_texts, expanded_texts
-- DuckDB's lower() does not know the final sigma, so that is written out first.
WITH texts AS (SELECT review_text AS text FROM raw_texts UNION SELECT expanded_text FROM expanded_texts),
lowered AS (
    SELECT text, lower(regexp_replace(
        regexp_replace(regexp_replace(text, '\p{Nd}', '', 'g'), 'Σ([.:''’\pM]*[\p{Lu}\p{Ll}])', 'σ\1', 'g'),
        '([\p{Lu}\p{Ll}][.:''’\pM]*)Σ', '\1ς', 'g'
    )) AS lowered
    FROM texts
)
SELECT text, regexp_extract_all(regexp_replace(lowered, '[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g'),
    '[\pL\pN_]+') AS words
FROM lowered
