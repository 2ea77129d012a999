-- uses: stored_ratings
SELECT 'movie' AS side, movie_id AS id, count(rating) AS n_ratings FROM stored_ratings WHERE id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'user', user_id, count(rating) FROM stored_ratings WHERE user_id IS NOT NULL GROUP BY ALL
