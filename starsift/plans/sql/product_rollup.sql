-- uses: product_reviews
SELECT product.*, row_number() OVER (ORDER BY product) - 1 AS product_index, count(*) AS n_reviews,
    string_agg(review_text, ' ' ORDER BY review_id) AS review_text, round_even(median(review_star), 0) AS review_star
FROM product_reviews GROUP BY product
