-- uses: export_records
SELECT * FROM (SELECT DISTINCT * EXCLUDE (file_name, reason) FROM export_records WHERE reason IS NULL)
QUALIFY count(*) OVER (PARTITION BY review_id) = 1
