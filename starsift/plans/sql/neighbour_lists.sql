-- uses: product_similarities, product_reviews, cleaned_scores
SELECT a AS product, b AS candidate, similarity, compound
FROM product_similarities JOIN (
    SELECT product AS b, median(compound) AS compound FROM product_reviews JOIN cleaned_scores USING (review_text)
    GROUP BY product
) USING (b) WHERE rank <= 10
