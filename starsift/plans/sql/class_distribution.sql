SELECT product_name AS label, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, product_name) AS size_rank,
    min(review_id) AS first_review_id, row_number() OVER (ORDER BY min(review_id)) AS appearance_rank
FROM reviews WHERE product_name IS NOT NULL GROUP BY product_name
