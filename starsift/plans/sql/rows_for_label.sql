-- uses: stored_reviews, class_distribution
SELECT * FROM stored_reviews WHERE product_name = (SELECT label FROM class_distribution WHERE size_rank = 1)
