-- uses: drop_null_text, text_terms
WITH counts AS (
    SELECT review_id, term, n FROM reviews JOIN text_terms USING (review_text)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'similarity')
), vectors AS (
    SELECT review_id, term, n / sqrt(sum(n * n) OVER (PARTITION BY review_id)) AS unit FROM counts
    WHERE term IN (SELECT term FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000)
), chosen AS (
    SELECT product_name AS query_name, min(review_id) AS query_review_id FROM drop_null_text
    WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1
), dots AS (
    SELECT v.review_id, sum(q.unit * v.unit) AS dot
    FROM chosen JOIN vectors q ON q.review_id = query_review_id JOIN vectors v USING (term) GROUP BY ALL
), nearest AS (
    SELECT chosen.*, product_name, coalesce(dot, 0) AS score,
        row_number() OVER (ORDER BY round(score, 9) DESC, review_id) AS place
    FROM chosen, drop_null_text LEFT JOIN dots USING (review_id) WHERE review_id != query_review_id QUALIFY place <= 10
)
SELECT query_name, query_review_id, min(place)::INT AS rank, product_name, min(score) AS similarity,
    count(*) AS n_reviews
FROM nearest GROUP BY ALL
