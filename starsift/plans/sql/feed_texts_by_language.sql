-- uses: text_tokens, feed_messages
SELECT message_id, review_id, m.lang,
    coalesce(string_agg(coalesce(lemmas.lemma, token), ' ' ORDER BY token_pos) FILTER (word IS NULL),
        '') AS cleaned_text
FROM (SELECT * REPLACE (coalesce(lang, 'english') AS lang) FROM feed_messages WHERE review_text IS NOT NULL) m
LEFT JOIN text_tokens USING (review_text)
LEFT JOIN stop_words ON list_name = m.lang AND word = token
LEFT JOIN lemmas ON lemmas.lang = m.lang AND form = token
GROUP BY message_id, review_id, m.lang
