-- uses: product_reviews, cleaned_scores
SELECT product.*, count(*) AS n_reviews, string_agg(cleaned_text, ' ' ORDER BY review_id) AS cleaned_text,
    round_even(median(review_star), 0) AS review_star, median(compound) AS compound
FROM product_reviews JOIN cleaned_scores USING (review_text) GROUP BY product
