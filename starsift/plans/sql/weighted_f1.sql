-- uses: starred_reviews, cleaned_scores
WITH judged AS (
    SELECT main_department, star_class, sentiment, (star_class = sentiment)::INT AS is_right
    FROM starred_reviews JOIN cleaned_scores USING (review_text)
)
SELECT main_department, count(*) AS n, avg(is_right) AS accuracy, avg(f1) AS weighted_f1
FROM judged JOIN (
    SELECT main_department, label AS star_class, avg(is_right) AS f1
    FROM (SELECT *, unnest([star_class, sentiment]) AS label FROM judged) GROUP BY main_department, label
) USING (main_department, star_class) GROUP BY main_department
