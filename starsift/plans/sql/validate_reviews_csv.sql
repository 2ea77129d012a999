-- uses: export_records, read_reviews_csv
WITH outcomes AS (
    SELECT file_name, review_text,
        coalesce(reason, if(review_id IN (SELECT review_id FROM read_reviews_csv), 'good', 'key_conflict')) AS outcome
    FROM export_records
)
SELECT file_name, count(outcome) AS n_records,
    count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (outcome = 'bad_key') AS n_bad_key,
    count(*) FILTER (outcome = 'bad_star') AS n_bad_star,
    count(*) FILTER (outcome = 'key_conflict') AS n_key_conflict,
    count(*) FILTER (outcome = 'good') AS n_good,
    count(*) FILTER (outcome = 'good' AND review_text IS NULL) AS n_null_text
FROM review_files LEFT JOIN outcomes USING (file_name) GROUP BY file_name
