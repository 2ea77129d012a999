-- uses: clean_text_by_language
WITH counts AS (
    SELECT lang, label, word, count(*) AS n
    FROM (
        SELECT c.lang, product_name AS label, unnest(string_split(cleaned_text, ' ')) AS word
        FROM clean_text_by_language c JOIN reviews USING (review_id)
    )
    WHERE label IS NOT NULL AND word != '' GROUP BY ALL
)
SELECT lang, label, row_number() OVER (PARTITION BY lang, label ORDER BY n DESC, word)::INT AS rank, word, n,
    n / max(n) OVER (PARTITION BY lang, label) AS weight
FROM counts QUALIFY rank <= 200
