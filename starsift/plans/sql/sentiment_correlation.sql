-- uses: score_values
SELECT a.score AS score_a, b.score AS score_b, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM score_values a JOIN score_values b USING (review_id) GROUP BY ALL
