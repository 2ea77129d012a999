-- uses: product_reviews
SELECT product.* FROM product_reviews ORDER BY md5('42:' || review_id), review_id LIMIT 1
