-- uses: product_reviews, text_terms
SELECT product, term, sum(n)::BIGINT AS n FROM product_reviews JOIN text_terms USING (review_text) GROUP BY ALL
