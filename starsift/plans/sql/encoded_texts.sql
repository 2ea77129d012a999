-- uses: text_terms, vocabulary
SELECT review_text, term, term_index, n, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY review_text)) AS weight
FROM text_terms JOIN vocabulary USING (term)
