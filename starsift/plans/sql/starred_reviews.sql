-- uses: drop_null_text
SELECT *,
    CASE WHEN review_star < 3 THEN 'negative' WHEN review_star = 3 THEN 'neutral' ELSE 'positive' END AS star_class
FROM drop_null_text WHERE review_star IS NOT NULL
