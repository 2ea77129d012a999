-- uses: product_reviews, product_vectors
WITH products AS (SELECT DISTINCT product FROM product_reviews),
dots AS (
    SELECT x.product AS a, y.product AS b, sum(x.unit * y.unit) AS dot
    FROM product_vectors x JOIN product_vectors y USING (term) GROUP BY ALL
)
SELECT a, b, coalesce(dot, 0) AS similarity,
    row_number() OVER (PARTITION BY a ORDER BY round(similarity, 9) DESC, b)::INT AS rank
FROM (SELECT x.product AS a, y.product AS b FROM products x, products y) LEFT JOIN dots USING (a, b) WHERE a != b
