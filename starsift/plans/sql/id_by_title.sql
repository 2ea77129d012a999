SELECT title, min(movie_id) AS movie_id, count(*) AS n_matches FROM movies WHERE title IS NOT NULL GROUP BY title
