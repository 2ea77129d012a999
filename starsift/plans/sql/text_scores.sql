-- uses: cleaned_texts, sentiment_tokens, text_valences
WITH texts AS (SELECT review_text AS text FROM cleaned_texts UNION SELECT cleaned_text FROM cleaned_texts),
sums AS (
    SELECT text, round(sum(v), 11) AS total, round(sum(if(v > 0, v + 1, 0)), 11) AS p,
        round(sum(if(v < 0, 1 - v, 0)), 11) AS m,
        count(*) FILTER (v = 0) AS u
    FROM (SELECT text, coalesce(text_valences.valence, 0) AS v FROM sentiment_tokens
        LEFT JOIN text_valences USING (text, token_pos))
    GROUP BY text
), emphasised AS (
    SELECT text, u, len(regexp_extract_all(text, '\?')) AS questions,
        0.292 * least(len(regexp_extract_all(text, '!')), 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS e,
        total + sign(total) * e AS s, p + if(p > m, e, 0) AS plus, m + if(m > p, e, 0) AS minus
    FROM sums
)
SELECT text,
    coalesce(round(minus / (plus + minus + u), 3), 0) AS neg,
    coalesce(round(u / (plus + minus + u), 3), 0) AS neu,
    coalesce(round(plus / (plus + minus + u), 3), 0) AS pos,
    coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM texts LEFT JOIN emphasised USING (text)
