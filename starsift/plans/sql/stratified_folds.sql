-- uses: fold_rows
SELECT id AS review_id, label AS star_class, fold FROM fold_rows WHERE source = 'all reviews'
