-- uses: product_reviews, product_similarities
WITH RECURSIVE reached AS (
    SELECT DISTINCT product, product AS other FROM product_reviews
    UNION
    SELECT product, b FROM reached JOIN product_similarities ON a = other AND round(similarity, 9) >= 0.7
)
SELECT product.*, root.product_name AS family_name, root.main_department AS family_main_department,
    root.sub_department AS family_sub_department, count(*) OVER (PARTITION BY root) AS family_size
FROM (SELECT product, min(other) AS root FROM reached GROUP BY product)
