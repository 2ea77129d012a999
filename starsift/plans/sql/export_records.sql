-- Every record of every export, with what is wrong with it taken on its own.
WITH listed AS (
    SELECT file_name, regexp_extract_all(
        csv_text, '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*)*(?:\n|$)'
    ) AS lines
    FROM review_files
), records AS (
    SELECT file_name, regexp_replace(unnest(lines[2:]), '\r?\n$', '') AS record FROM listed
), fields AS (
    SELECT file_name, regexp_full_match(record || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){9}') AS is_whole,
        [CASE WHEN value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan',
                                 'null') THEN value END
         FOR value IN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                       FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]] AS f
    FROM records WHERE record != ''
)
SELECT file_name, try_cast(f[1] AS BIGINT) AS review_id, f[2] AS product_name, f[3] AS main_department,
    f[4] AS sub_department, f[5] AS reviewer_name, try_cast(f[8] AS DOUBLE) AS review_star, f[7] AS review_text,
    CASE WHEN NOT is_whole THEN 'bad_shape'
         WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') THEN 'bad_key'
         WHEN NOT regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_star' END AS reason
FROM fields
