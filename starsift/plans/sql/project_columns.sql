-- uses: stored_reviews
SELECT review_id, product_name, main_department, sub_department, review_star, review_text FROM stored_reviews
