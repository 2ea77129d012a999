-- uses: stored_reviews
SELECT * FROM stored_reviews ORDER BY review_id LIMIT 5
