-- uses: vocabulary_by_language
SELECT review_id, lang, term, term_index, n, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM language_terms JOIN vocabulary_by_language USING (lang, term)
