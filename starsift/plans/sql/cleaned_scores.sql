-- uses: cleaned_texts, text_scores
SELECT * EXCLUDE (text) FROM cleaned_texts JOIN text_scores ON text = cleaned_text
