-- uses: product_terms
SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY product)) AS unit FROM product_terms WHERE term IN (
    SELECT term FROM product_terms WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'similarity')
    GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000
)
