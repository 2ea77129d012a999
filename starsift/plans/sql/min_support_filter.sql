-- uses: stored_ratings
SELECT * FROM stored_ratings
QUALIFY user_id IS NOT NULL AND count(rating) OVER (PARTITION BY user_id) >= 1500
    AND movie_id IS NOT NULL AND count(rating) OVER (PARTITION BY movie_id) >= 300
