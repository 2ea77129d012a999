-- uses: feed_messages, cleaned_scores
SELECT message_id, review_id, neg, neu, pos, compound, sentiment FROM feed_messages
JOIN cleaned_scores USING (review_text)
