-- uses: text_valences
SELECT review_id, token_pos, token, valence FROM reviews JOIN text_valences ON text = review_text
