-- uses: split_rows, fold_rows
-- Trial -1 is the train/test split, and trials 0 to 4 hold out one fold of the training rows each.
WITH trials AS (
    SELECT -1 AS trial, id, label, split = 'test' AS held_out FROM split_rows WHERE source = 'vectors'
    UNION ALL
    SELECT trial, id, label, fold = trial FROM fold_rows, range(5) AS numbers(trial) WHERE source = 'vectors'
), cells AS (
    SELECT trials.*, generate_subscripts(features, 1) AS feature, unnest(features) AS x FROM trials
    JOIN labelled_vectors ON sample_id = id
), smoothing AS (
    SELECT trial, 1e-9 * max(variance) AS epsilon
    FROM (SELECT trial, var_pop(x) AS variance FROM cells WHERE NOT held_out GROUP BY trial, feature) GROUP BY trial
), model AS (
    SELECT trial, label AS class, feature, count(*) AS size, avg(x) AS mean, var_pop(x) + any_value(epsilon) AS variance
    FROM cells JOIN smoothing USING (trial) WHERE NOT held_out GROUP BY trial, label, feature
), scores AS (
    SELECT trial, id, label, class, ln(size) - sum(ln(variance) + (x - mean) ^ 2 / variance) / 2 AS score
    FROM cells JOIN model USING (trial, feature) WHERE held_out GROUP BY trial, id, label, class, size
)
SELECT trial, id, label AS actual, first(class ORDER BY score DESC, class) AS predicted,
    1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY trial, id) AS best FROM scores) GROUP BY trial, id, label
