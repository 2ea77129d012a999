-- uses: multinomial_predictions
SELECT id AS review_id, actual, predicted, probability FROM multinomial_predictions WHERE task = 'stars'
