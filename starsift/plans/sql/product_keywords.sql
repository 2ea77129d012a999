-- uses: product_reviews, product_terms
WITH kept AS (
    SELECT term, ln((1 + (SELECT count(DISTINCT product) FROM product_reviews)) / (1 + count(*))) + 1 AS idf
    FROM product_terms GROUP BY term ORDER BY sum(n) DESC, term LIMIT 5000
), weights AS (
    SELECT product, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY product)) AS weight
    FROM product_terms JOIN kept USING (term)
)
SELECT product.*, row_number() OVER (PARTITION BY product ORDER BY round(weight, 9) DESC, term)::INT AS rank, term,
    weight
FROM weights QUALIFY rank <= 10
