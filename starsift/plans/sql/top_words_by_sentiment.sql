-- uses: text_words, cleaned_scores
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word)::INT AS rank, word, n,
    n / max(n) OVER (PARTITION BY sentiment) AS weight, n / sum(n) OVER (PARTITION BY word) AS class_share
FROM (
    SELECT sentiment, word, count(*) AS n
    FROM reviews JOIN cleaned_scores USING (review_text) JOIN text_words USING (review_text) GROUP BY ALL
) QUALIFY rank <= 200
