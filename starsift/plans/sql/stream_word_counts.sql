-- uses: feed_messages, text_words
SELECT main_department, word, count(*) AS n
FROM feed_messages JOIN text_words USING (review_text) WHERE main_department IS NOT NULL GROUP BY ALL
