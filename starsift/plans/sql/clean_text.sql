-- uses: stored_reviews, cleaned_texts
SELECT review_id, product_name, main_department, sub_department, review_star, cleaned_text
FROM stored_reviews JOIN cleaned_texts USING (review_text)
