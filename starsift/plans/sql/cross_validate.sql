-- uses: gaussian_predictions
SELECT trial::INT AS fold, count(*) AS n_rows, avg(f1) AS weighted_f1, avg(avg(f1)) OVER () AS mean_f1
FROM gaussian_predictions JOIN (
    SELECT trial, label AS actual, avg(is_right::INT) AS f1
    FROM (SELECT trial, unnest([actual, predicted]) AS label, actual = predicted AS is_right FROM gaussian_predictions)
    GROUP BY ALL
) USING (trial, actual) WHERE trial >= 0 GROUP BY trial
