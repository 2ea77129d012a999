-- uses: multinomial_predictions, stratified_split
SELECT review_id, lang, star_class AS actual, predicted, probability
FROM stratified_split JOIN clean_text_by_language USING (review_id)
LEFT JOIN multinomial_predictions ON id = review_id AND task = 'stars in ' || lang
WHERE split = 'test'
