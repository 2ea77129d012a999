-- uses: normalized_texts
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS normalized_text FROM reviews
JOIN normalized_texts ON text = review_text
