-- uses: multinomial_predictions
SELECT message_id, review_id, lang, predicted, probability
FROM feed_texts_by_language LEFT JOIN multinomial_predictions ON id = message_id AND task = 'feed in ' || lang
