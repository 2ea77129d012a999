-- uses: sentiment_scores
SELECT * FROM sentiment_scores UNPIVOT (value FOR score IN (neg, neu, pos, compound))
