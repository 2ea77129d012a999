-- uses: confusion_matrix
WITH classes AS (
    SELECT actual AS label, coalesce(n / nullif(n_predicted, 0), 0) AS "precision",
        coalesce(n / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support::BIGINT AS support
    FROM (SELECT *, sum(n) OVER (PARTITION BY actual) AS support, sum(n) OVER (PARTITION BY predicted) AS n_predicted
        FROM confusion_matrix)
    WHERE actual = predicted
)
SELECT * FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
