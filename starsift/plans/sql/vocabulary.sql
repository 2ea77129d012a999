-- uses: text_terms
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
    ln((1 + (SELECT count(review_text) FROM reviews)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, sum(n)::BIGINT AS total_count, count(*) AS doc_count
    FROM reviews JOIN text_terms USING (review_text) GROUP BY term ORDER BY total_count DESC, term LIMIT 5000
)
