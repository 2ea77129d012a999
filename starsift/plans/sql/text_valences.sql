-- uses: sentiment_tokens
WITH context AS (
    SELECT text, token_pos, token, kind, valence + sign(valence) * if(shouted, 0.733, 0) AS v0,
        lag(t, 1) OVER w AS back1, lag(t, 2) OVER w AS back2, lag(t, 3) OVER w AS back3,
        lead(token) OVER w AS next_token,
        min(token_pos) FILTER (token = 'but') OVER (PARTITION BY text_id) AS but_pos
    FROM (SELECT *, {'token': token, 'kind': kind, 'boost': valence + if(shouted, 0.733, 0)} AS t FROM sentiment_tokens)
    WINDOW w AS (PARTITION BY text_id ORDER BY token_pos)
), modified AS (
    SELECT *,
        CASE WHEN back1.kind = 'booster' THEN v0 + if(v0 < 0, -1, 1) * back1.boost
             WHEN back1.kind = 'negator' THEN v0 * -0.74 ELSE v0 END AS v1,
        CASE WHEN back2.kind = 'booster' THEN v1 + if(v1 < 0, -1, 1) * back2.boost * 0.95
             WHEN back2.kind = 'negator' THEN v1 * if(back2.token = 'never' AND back1.token IN ('so', 'this'), 1.5,
                 -0.74)
             ELSE v1 END AS v2,
        CASE WHEN back3.kind = 'booster' THEN v2 + if(v2 < 0, -1, 1) * back3.boost * 0.9
             WHEN back3.kind = 'negator' THEN v2 * if(back3.token = 'never' AND back2.token IN ('so', 'this'), 1.25,
                 -0.74)
             ELSE v2 END AS v3
    FROM context WHERE kind = 'word'
)
SELECT text, token_pos, token, coalesce(idiom_valence, v3)
    * if(back1.token = 'least' AND coalesce(back2.token, '') NOT IN ('at', 'very'), -0.74, 1)
    * if(token = 'kind' AND next_token = 'of', 0, 1)
    * CASE WHEN token_pos < but_pos THEN 0.5 WHEN token_pos > but_pos THEN 1.5 ELSE 1 END AS valence
FROM modified LEFT JOIN (SELECT token AS idiom, valence AS idiom_valence FROM sentiment_lexicon WHERE kind = 'idiom')
    ON idiom = back1.token || ' ' || token
