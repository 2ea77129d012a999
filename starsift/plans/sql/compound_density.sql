-- uses: sentiment_scores
WITH span AS (
    SELECT count(compound) AS n, min(compound) AS low, max(compound) AS high, stddev_samp(compound) * pow(n, -0.2) AS h
    FROM sentiment_scores
), grid AS (SELECT *, low + (high - low) * point / 199 AS x FROM span, range(200) AS numbers(point) WHERE low < high)
SELECT point::INT AS point, x, avg(exp(-pow((x - compound) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
    density * any_value(n * (high - low) / 20) AS scaled_count
FROM grid, sentiment_scores GROUP BY point, x
