-- uses: feed_messages, multinomial_predictions
SELECT message_id, review_id, predicted, probability
FROM feed_messages JOIN multinomial_predictions ON task = 'feed' AND id = message_id
