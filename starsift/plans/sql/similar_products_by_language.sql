-- uses: language_terms
WITH texts AS (
    SELECT review_id, c.lang, struct_pack(product_name, main_department, sub_department) AS product
    FROM clean_text_by_language c JOIN reviews USING (review_id)
    WHERE product_name IS NOT NULL AND main_department IS NOT NULL AND sub_department IS NOT NULL
), counts AS (
    SELECT lang, product, term, sum(n) AS n FROM texts JOIN language_terms USING (review_id, lang)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'similarity') GROUP BY ALL
), vectors AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY lang, product)) AS unit FROM counts SEMI JOIN (
        SELECT lang, term FROM counts GROUP BY lang, term
        QUALIFY row_number() OVER (PARTITION BY lang ORDER BY sum(n) DESC, term) <= 1000
    ) USING (lang, term)
), queries AS (
    SELECT lang, product.product_name AS query_name, min(product) AS query FROM texts GROUP BY lang, query_name
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, query_name) = 1
), dots AS (
    SELECT x.lang, y.product, sum(x.unit * y.unit) AS dot
    FROM queries JOIN vectors x ON x.lang = queries.lang AND x.product = query
    JOIN vectors y ON y.lang = x.lang AND y.term = x.term GROUP BY ALL
)
SELECT lang, query_name,
    row_number() OVER (PARTITION BY lang ORDER BY round(coalesce(dot, 0), 9) DESC, product)::INT AS rank,
    unnest(product), coalesce(dot, 0) AS similarity
FROM (SELECT DISTINCT lang, product FROM texts) JOIN queries USING (lang) LEFT JOIN dots USING (lang, product)
WHERE product != query QUALIFY rank <= 10
