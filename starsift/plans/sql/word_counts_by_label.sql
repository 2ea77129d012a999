-- uses: text_words
SELECT product_name AS label, word, count(*) AS n
FROM reviews JOIN text_words USING (review_text) WHERE product_name IS NOT NULL GROUP BY ALL
