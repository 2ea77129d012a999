-- uses: multinomial_predictions
SELECT id AS review_id, predicted, probability FROM multinomial_predictions WHERE task = 'departments'
