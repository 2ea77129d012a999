-- uses: cleaned_texts
SELECT row_number() OVER (ORDER BY md5('42:' || review_id), review_id)::INT AS draw, review_id, product_name,
    review_text, cleaned_text
FROM reviews JOIN cleaned_texts USING (review_text) QUALIFY draw <= 5
