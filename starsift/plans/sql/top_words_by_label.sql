-- uses: word_counts_by_label
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INT AS rank, word, n,
    n / max(n) OVER (PARTITION BY label) AS weight
FROM word_counts_by_label QUALIFY rank <= 200
