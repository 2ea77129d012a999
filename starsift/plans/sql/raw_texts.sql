-- uses: read_reviews_csv
-- Every distinct text of the three sources. The steps that follow work per text, and jobs join them by text.
SELECT review_text FROM (
    SELECT review_text FROM reviews UNION SELECT review_text FROM review_feed UNION SELECT review_text
    FROM read_reviews_csv
) WHERE review_text IS NOT NULL
