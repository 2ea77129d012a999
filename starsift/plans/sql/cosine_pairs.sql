-- uses: product_similarities
SELECT a.product_name AS name_a, a.main_department AS main_department_a, a.sub_department AS sub_department_a,
    b.product_name AS name_b, b.main_department AS main_department_b, b.sub_department AS sub_department_b, similarity
FROM product_similarities WHERE a < b AND round(similarity, 9) >= 0.7
