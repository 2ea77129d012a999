-- uses: multinomial_nb
WITH classes AS (SELECT DISTINCT unnest([actual, predicted]) AS label FROM multinomial_nb)
SELECT actual, predicted, count(review_id) AS n
FROM (SELECT a.label AS actual, b.label AS predicted FROM classes a, classes b)
LEFT JOIN multinomial_nb USING (actual, predicted)
GROUP BY ALL
