SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS rating FROM ratings
