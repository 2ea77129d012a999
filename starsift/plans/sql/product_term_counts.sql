-- uses: product_vectors
SELECT product.*, term, n FROM product_vectors
