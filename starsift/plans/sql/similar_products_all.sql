-- uses: product_similarities
SELECT a.product_name AS query_name, a.main_department AS query_main_department,
    a.sub_department AS query_sub_department,
    rank, b.*, similarity
FROM product_similarities WHERE rank <= 10
