-- uses: expanded_texts
SELECT review_id, expanded_text, n_expanded FROM reviews JOIN expanded_texts USING (review_text)
