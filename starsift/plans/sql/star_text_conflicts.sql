-- uses: multinomial_predictions, stratified_folds, sentiment_scores
SELECT review_id, star_class,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END
        AS lexicon_class,
    predicted, probability,
    coalesce(predicted = lexicon_class AND list_sort([predicted, star_class]) = ['negative', 'positive'], false)
        AS is_conflict
FROM stratified_folds JOIN sentiment_scores USING (review_id)
LEFT JOIN multinomial_predictions ON id = review_id AND task = 'without fold ' || fold
