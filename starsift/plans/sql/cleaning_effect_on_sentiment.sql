-- uses: text_scores, cleaned_scores
SELECT raw.sentiment AS raw_sentiment, cleaned.sentiment AS cleaned_sentiment, count(*) AS n,
    count(*) / sum(count(*)) OVER () AS share, avg(abs(raw.compound - cleaned.compound)) AS mean_abs_change
FROM reviews JOIN cleaned_scores cleaned USING (review_text) JOIN text_scores raw ON text = review_text
GROUP BY raw.sentiment, cleaned.sentiment
