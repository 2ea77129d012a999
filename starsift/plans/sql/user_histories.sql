-- uses: product_reviews
SELECT reviewer_name, product, count(*) OVER (PARTITION BY reviewer_name) AS history_size,
    row_number() OVER (PARTITION BY reviewer_name ORDER BY max(review_id) DESC) = 1 AS is_latest
FROM product_reviews WHERE reviewer_name IS NOT NULL GROUP BY reviewer_name, product
