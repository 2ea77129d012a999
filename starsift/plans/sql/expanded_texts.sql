-- uses: raw_texts
WITH forms AS (SELECT map(list(form), list(expansion)) AS expansions FROM contractions),
pieces AS (
    SELECT review_text,
        [{'piece': piece, 'expansion': expansions[replace(lower(replace(piece, 'İ', 'i' || chr(775))), '’', '''')]}
         FOR piece IN regexp_extract_all(review_text, '[\pL\pN_]+(?:[''’][\pL\pN_]+)*|[^\pL\pN_]+')] AS pieces
    FROM raw_texts, forms
)
SELECT review_text,
    coalesce(array_to_string([coalesce(p.expansion, p.piece) FOR p IN pieces], ''), '') AS expanded_text,
    len([p FOR p IN pieces IF p.expansion IS NOT NULL])::INT AS n_expanded
FROM pieces
