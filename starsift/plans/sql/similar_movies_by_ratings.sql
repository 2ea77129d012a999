-- uses: min_support_filter
WITH vectors AS (
    SELECT movie_id, user_id, avg(rating) / nullif(sqrt(sum(avg(rating) ^ 2) OVER (PARTITION BY movie_id)), 0) AS unit
    FROM min_support_filter WHERE rating IS NOT NULL GROUP BY movie_id, user_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.unit * b.unit) AS similarity
    FROM vectors a JOIN vectors b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC,
    similar_movie_id)::INT AS rank,
    similar_movie_id, similarity
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10
