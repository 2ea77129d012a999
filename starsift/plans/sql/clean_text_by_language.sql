-- uses: text_tokens
SELECT review_id, r.lang,
    coalesce(string_agg(coalesce(lemmas.lemma, token), ' ' ORDER BY token_pos) FILTER (word IS NULL),
        '') AS cleaned_text
FROM (SELECT review_id, review_text, coalesce(lang, 'english') AS lang FROM reviews WHERE review_text IS NOT NULL) r
LEFT JOIN text_tokens USING (review_text)
LEFT JOIN stop_words ON list_name = r.lang AND word = token
LEFT JOIN lemmas ON lemmas.lang = r.lang AND form = token
GROUP BY review_id, r.lang
