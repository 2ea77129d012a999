-- uses: text_scores
SELECT review_id, neg, neu, pos, compound FROM reviews LEFT JOIN text_scores ON text = review_text
