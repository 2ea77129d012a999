-- uses: product_similarities, product_vectors
SELECT a.product_name AS query_name, a.main_department AS query_main_department,
    a.sub_department AS query_sub_department,
    rank, b.*,
    row_number() OVER (PARTITION BY a, b ORDER BY x.n * y.n DESC, x.term)::INT AS term_rank,
    x.term, x.n AS query_n, y.n, x.unit * y.unit AS contribution
FROM product_similarities
JOIN product_vectors x ON x.product = a
JOIN product_vectors y ON y.product = b AND y.term = x.term
WHERE rank <= 10
QUALIFY term_rank <= 5
