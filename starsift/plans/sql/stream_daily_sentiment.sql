-- uses: feed_messages, cleaned_scores
SELECT make_timestamp(epoch_us(coalesce(written_at, received_at)))::DATE AS review_day, main_department,
    count(*) AS n_messages,
    count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'negative') AS n_negative,
    avg(compound) AS mean_compound
FROM feed_messages JOIN cleaned_scores USING (review_text) WHERE main_department IS NOT NULL GROUP BY ALL
