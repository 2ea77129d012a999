-- uses: table_info
SELECT column_name, n_null FROM table_info
