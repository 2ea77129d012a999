-- uses: stored_reviews, latest_messages
SELECT *, 'kept' AS origin FROM stored_reviews ANTI JOIN latest_messages USING (review_id)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, written_at, received_at),
    if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS origin
FROM latest_messages
