-- uses: stored_reviews
SELECT *, {'product_name': product_name, 'main_department': main_department,
    'sub_department': sub_department} AS product
FROM stored_reviews WHERE review_text || product_name || main_department || sub_department IS NOT NULL
