-- uses: drop_null_text
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS ordinal, * EXCLUDE (review_id) FROM drop_null_text
