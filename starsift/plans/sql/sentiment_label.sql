-- uses: cleaned_scores
SELECT review_id, neg, neu, pos, compound, sentiment FROM reviews JOIN cleaned_scores USING (review_text)
