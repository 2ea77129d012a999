-- uses: product_reviews
SELECT product.*, row_number() OVER (PARTITION BY product ORDER BY part) - 1 AS part_index,
    min(review_id) AS first_review_id, count(*) AS n_reviews,
    string_agg(review_text, ' ' ORDER BY review_id) AS part_text
FROM (
    SELECT *, (sum(strlen(review_text) + 1) OVER so_far - strlen(review_text) - 1) // 8192 AS part
    FROM product_reviews WINDOW so_far AS (PARTITION BY product ORDER BY review_id)
)
GROUP BY product, part
