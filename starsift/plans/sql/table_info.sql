-- uses: review_cells
SELECT column_name,
    CASE column_name WHEN 'review_id' THEN 'bigint' WHEN 'review_star' THEN 'double' ELSE 'string' END AS data_type,
    count(*) AS n_rows, count(value) AS n_non_null, count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct
FROM review_cells GROUP BY column_name
