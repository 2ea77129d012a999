SELECT DISTINCT * REPLACE (if(isnan(review_star), NULL, review_star) AS review_star) FROM review_feed
