-- uses: split_rows
-- Five folds of all reviews, three of the training reviews and five of the training vectors.
WITH sets AS (
    SELECT 'all reviews' AS source, 5 AS k, id, label FROM split_rows WHERE source = 'reviews'
    UNION ALL
    SELECT source, if(source = 'reviews', 3, 5), id, label FROM split_rows WHERE split = 'train'
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY source ORDER BY first_id, id) - 1) % k AS dealt,
        row_number() OVER (PARTITION BY source, label ORDER BY id) AS turn
    FROM (SELECT *, min(id) OVER (PARTITION BY source, label) AS first_id FROM sets)
)
SELECT source, id, label, fold FROM placed JOIN (
    SELECT source, label, dealt::INT AS fold, row_number() OVER (PARTITION BY source, label ORDER BY dealt) AS turn
    FROM placed
) USING (source, label, turn)
