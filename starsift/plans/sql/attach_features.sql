-- uses: drop_null_text, encoded_texts
SELECT review_id, product_name, main_department, sub_department, review_star,
    coalesce(term_indexes, []) AS term_indexes, coalesce(term_counts, []) AS term_counts,
    coalesce(weights, []) AS weights
FROM drop_null_text LEFT JOIN (
    SELECT review_text, list(term_index ORDER BY term_index) AS term_indexes,
        list(n ORDER BY term_index) AS term_counts,
        list(weight ORDER BY term_index) AS weights
    FROM encoded_texts GROUP BY review_text
) USING (review_text)
