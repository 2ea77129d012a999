-- uses: read_reviews_csv, text_terms
WITH usable AS (
    SELECT *, {'product_name': product_name, 'main_department': main_department,
        'sub_department': sub_department} AS product
    FROM read_reviews_csv WHERE review_text || product_name || main_department || sub_department IS NOT NULL
), counts AS (
    SELECT product, term, sum(n) AS n FROM usable JOIN text_terms USING (review_text)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'similarity') GROUP BY ALL
), vectors AS (
    SELECT product, term, n / sqrt(sum(n * n) OVER (PARTITION BY product)) AS unit FROM counts
    WHERE term IN (SELECT term FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000)
), chosen AS (SELECT min(product) AS query FROM usable
    GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1),
dots AS (
    SELECT v.product, sum(q.unit * v.unit) AS dot
    FROM chosen JOIN vectors q ON q.product = query JOIN vectors v USING (term) GROUP BY ALL
)
SELECT query.product_name AS query_name, row_number() OVER (ORDER BY round(coalesce(dot, 0), 9) DESC,
    product)::INT AS rank,
    product.*, coalesce(dot, 0) AS similarity
FROM chosen, (SELECT * FROM (SELECT DISTINCT product FROM usable) LEFT JOIN dots USING (product))
WHERE product != query QUALIFY rank <= 10
