-- uses: split_rows
SELECT id AS review_id, label AS star_class, split FROM split_rows WHERE source = 'reviews'
