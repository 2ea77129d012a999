SELECT count(DISTINCT product_name) AS n_distinct FROM reviews
