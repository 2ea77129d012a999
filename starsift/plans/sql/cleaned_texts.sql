-- uses: raw_texts, text_tokens
SELECT review_text, coalesce(string_agg(lemma, ' ' ORDER BY token_pos) FILTER (NOT is_stop), '') AS cleaned_text
FROM raw_texts LEFT JOIN text_tokens USING (review_text) GROUP BY review_text
