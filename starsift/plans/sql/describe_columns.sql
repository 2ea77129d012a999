-- uses: stored_reviews, review_cells
SELECT 'review_star' AS column_name, count(review_star) AS n, avg(review_star) AS mean, stddev_samp(review_star) AS std,
    min(review_star) AS min_value, quantile_cont(review_star, 0.25) AS q25, quantile_cont(review_star, 0.5) AS q50,
    quantile_cont(review_star, 0.75) AS q75, max(review_star) AS max_value
FROM stored_reviews
UNION ALL BY NAME
SELECT column_name, sum(times)::BIGINT AS n, count(value) AS n_distinct,
    first(value ORDER BY times DESC, value) AS top_value, nullif(max(times), 0) AS top_count
FROM (SELECT column_name, value, count(value) AS times FROM review_cells GROUP BY ALL)
WHERE column_name NOT IN ('review_id', 'review_star') GROUP BY column_name
