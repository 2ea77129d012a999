-- uses: cleaned_texts
-- The tokens of every raw and every cleaned text.
WITH texts AS (SELECT review_text AS text FROM cleaned_texts UNION SELECT cleaned_text FROM cleaned_texts),
listed AS (
    SELECT text, row_number() OVER () AS text_id, regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]{2,}') AS pieces
    FROM texts
), pieces AS (
    SELECT text, text_id, (generate_subscripts(pieces, 1) - 1)::INT AS token_pos, unnest(pieces) AS piece FROM listed
), tokens AS (
    SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped,
        if(length(stripped) < 2, piece, stripped) AS written,
        lower(regexp_replace(replace(written, 'İ', 'i' || chr(775)), '(\pL)Σ($|[^\pL.:''’])', '\1ς\2', 'g')) AS token,
        regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS in_capitals
    FROM pieces
)
SELECT text, text_id, token_pos, token, kind, valence,
    in_capitals AND NOT bool_and(in_capitals) OVER (PARTITION BY text_id) AS shouted
FROM tokens LEFT JOIN sentiment_lexicon USING (token)
