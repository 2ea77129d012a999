SELECT movie_id, title FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings)
