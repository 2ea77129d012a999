-- uses: product_reviews, normalized_texts
WITH tokens AS (SELECT product, review_id, unnest(words[:512]) AS token FROM product_reviews
    JOIN normalized_texts ON text = review_text),
cells AS (SELECT token, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS value
    FROM token_vectors),
by_review AS (SELECT product, review_id, place, avg(value) AS value FROM tokens JOIN cells USING (token) GROUP BY ALL),
by_product AS (SELECT product, place, avg(value) AS value FROM by_review GROUP BY ALL),
vectors AS (SELECT product, list(value ORDER BY place) AS vector FROM by_product GROUP BY product),
pairs AS (
    SELECT x.product AS a, y.product AS b, list_cosine_similarity(x.vector, y.vector) AS similarity
    FROM vectors x, vectors y WHERE x.product != y.product
)
SELECT a.product_name AS query_name, a.main_department AS query_main_department,
    a.sub_department AS query_sub_department,
    row_number() OVER (PARTITION BY a ORDER BY round(similarity, 9) DESC, b)::INT AS rank, b.*, similarity
FROM pairs QUALIFY rank <= 10
