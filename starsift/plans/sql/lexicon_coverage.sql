-- uses: sentiment_tokens
SELECT token, kind, count(*) AS n, count(*) FILTER (shouted) AS n_shouted, count(DISTINCT review_id) AS n_reviews
FROM reviews JOIN sentiment_tokens ON text = review_text GROUP BY token, kind
