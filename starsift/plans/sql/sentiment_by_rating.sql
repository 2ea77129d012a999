-- uses: stored_reviews, cleaned_scores
SELECT review_star, score, count(*) AS n, avg(value) AS mean,
    mean - 1.96 * stddev_samp(value) / sqrt(n) AS ci_low, mean + 1.96 * stddev_samp(value) / sqrt(n) AS ci_high
FROM (SELECT * FROM stored_reviews JOIN cleaned_scores USING (review_text))
UNPIVOT (value FOR score IN (neg, neu, pos, compound))
WHERE review_star IS NOT NULL GROUP BY review_star, score
