-- uses: product_sentiment_rollup
SELECT main_department, sub_department,
    row_number() OVER (PARTITION BY main_department, sub_department
                       ORDER BY round(compound, 9) DESC, n_reviews DESC, product_name)::INT AS rank,
    product_name, n_reviews, review_star, compound
FROM product_sentiment_rollup QUALIFY rank <= 10
