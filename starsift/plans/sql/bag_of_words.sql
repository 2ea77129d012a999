-- uses: encoded_texts
SELECT review_id, term, term_index, n FROM reviews JOIN encoded_texts USING (review_text)
