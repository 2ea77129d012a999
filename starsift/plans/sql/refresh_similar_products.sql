-- uses: upsert_reviews, text_terms, product_vectors
WITH merged AS (
    SELECT review_text, {'product_name': product_name, 'main_department': main_department,
        'sub_department': sub_department} AS product
    FROM upsert_reviews WHERE review_text || product_name || main_department || sub_department IS NOT NULL
),
products AS (SELECT DISTINCT product FROM merged),
counts AS (
    SELECT product, term, sum(n) AS n FROM merged JOIN text_terms USING (review_text)
    WHERE term IN (SELECT term FROM product_vectors) GROUP BY ALL
),
units AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY product)) AS unit FROM counts),
dots AS (
    SELECT x.product AS a, y.product AS b, sum(x.unit * y.unit) AS dot
    FROM units x JOIN units y USING (term) GROUP BY ALL
),
ranked AS (
    SELECT a, b, coalesce(dot, 0) AS similarity,
        row_number() OVER (PARTITION BY a ORDER BY round(similarity, 9) DESC, b)::INT AS rank
    FROM (SELECT x.product AS a, y.product AS b FROM products x, products y) LEFT JOIN dots USING (a, b) WHERE a != b
)
SELECT a.product_name AS query_name, a.main_department AS query_main_department,
    a.sub_department AS query_sub_department, rank, b.*, similarity
FROM ranked WHERE rank <= 10
