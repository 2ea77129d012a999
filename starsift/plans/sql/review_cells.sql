-- uses: stored_reviews
SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
