WITH described AS (SELECT * FROM movies WHERE synopsis IS NOT NULL),
counts AS (
    SELECT movie_id, term, count(*) AS n
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(synopsis), '[\pL\pN_]{2,}')) AS term FROM described)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'similarity') GROUP BY ALL
), vectors AS (
    SELECT movie_id, term, n / sqrt(sum(n * n) OVER (PARTITION BY movie_id)) AS unit FROM counts
    WHERE term IN (SELECT term FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000)
), chosen AS (SELECT min(movie_id) AS query_movie_id FROM described WHERE title IS NOT NULL),
dots AS (
    SELECT v.movie_id, sum(q.unit * v.unit) AS dot
    FROM chosen JOIN vectors q ON q.movie_id = query_movie_id JOIN vectors v USING (term) GROUP BY ALL
)
SELECT query_movie_id, row_number() OVER (ORDER BY round(coalesce(dot, 0), 9) DESC, movie_id)::INT AS rank, movie_id,
    title,
    coalesce(dot, 0) AS similarity
FROM chosen, described LEFT JOIN dots USING (movie_id) WHERE movie_id != query_movie_id QUALIFY rank <= 10
