-- uses: latest_messages, cleaned_scores
SELECT product_name, main_department, sub_department, count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'negative') AS n_negative, avg(compound) AS mean_compound
FROM latest_messages JOIN cleaned_scores USING (review_text)
WHERE product_name || main_department || sub_department IS NOT NULL
GROUP BY product_name, main_department, sub_department
