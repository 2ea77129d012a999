-- uses: multinomial_predictions
WITH tried AS (SELECT * FROM multinomial_predictions WHERE task = 'grid'),
classes AS (
    SELECT alpha, trial, label AS actual, avg(is_right::INT) AS f1
    FROM (SELECT alpha, trial, unnest([actual, predicted]) AS label, actual = predicted AS is_right FROM tried)
    GROUP BY ALL
), candidates AS (
    SELECT alpha, avg(f1) FILTER (trial = 0) AS f1_fold0, avg(f1) FILTER (trial = 1) AS f1_fold1,
        avg(f1) FILTER (trial = 2) AS f1_fold2, (f1_fold0 + f1_fold1 + f1_fold2) / 3 AS mean_f1
    FROM tried JOIN classes USING (alpha, trial, actual) GROUP BY alpha
)
SELECT (row_number() OVER (ORDER BY alpha) - 1)::INT AS candidate, *,
    row_number() OVER (ORDER BY round(mean_f1, 9) DESC, alpha) = 1 AS is_best
FROM candidates
