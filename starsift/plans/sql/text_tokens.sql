-- uses: expanded_texts, normalized_texts
WITH tokens AS (
    SELECT review_text, (generate_subscripts(words, 1) - 1)::INT AS token_pos, unnest(words) AS token
    FROM expanded_texts JOIN normalized_texts ON text = expanded_text
)
SELECT tokens.*, token IN (SELECT word FROM stop_words WHERE list_name = 'english') AS is_stop,
    coalesce(lemma, token) AS lemma
FROM tokens LEFT JOIN (SELECT * FROM lemmas WHERE lang = 'english') ON form = token
