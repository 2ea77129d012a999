-- uses: text_tokens
SELECT review_id, token_pos, token, is_stop, lemma FROM reviews JOIN text_tokens USING (review_text)
