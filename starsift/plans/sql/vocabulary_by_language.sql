-- uses: language_terms
WITH kept AS (
    SELECT lang, term, sum(n)::BIGINT AS total_count, count(*) AS doc_count FROM language_terms GROUP BY lang, term
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY total_count DESC, term) <= 5000
)
SELECT lang, term, (row_number() OVER (PARTITION BY lang ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
    ln((1 + n_documents) / (1 + doc_count)) + 1 AS idf
FROM kept JOIN (SELECT lang, count(*) AS n_documents FROM clean_text_by_language GROUP BY lang) USING (lang)
