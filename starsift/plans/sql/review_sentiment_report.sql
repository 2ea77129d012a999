-- uses: read_reviews_csv, cleaned_scores
SELECT product_name, main_department, sub_department, count(*) AS n_reviews,
    string_agg(cleaned_text, ' ' ORDER BY review_id) AS cleaned_text,
    round_even(median(review_star), 0) AS review_star, median(compound) AS compound
FROM read_reviews_csv JOIN cleaned_scores USING (review_text)
WHERE product_name || main_department || sub_department IS NOT NULL
GROUP BY product_name, main_department, sub_department
