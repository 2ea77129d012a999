-- uses: export_records
SELECT * EXCLUDE (reason) FROM export_records WHERE reason IS NULL
