-- uses: upsert_reviews, cleaned_scores
SELECT product_name, main_department, sub_department, count(*) AS n_reviews,
    round_even(median(review_star), 0) AS review_star, median(compound) AS compound
FROM upsert_reviews JOIN cleaned_scores USING (review_text)
WHERE product_name || main_department || sub_department IS NOT NULL
GROUP BY product_name, main_department, sub_department
