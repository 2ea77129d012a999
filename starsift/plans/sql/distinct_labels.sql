SELECT main_department AS label, min(review_id) AS first_review_id,
    row_number() OVER (ORDER BY min(review_id)) AS appearance_rank
FROM reviews WHERE main_department IS NOT NULL GROUP BY main_department
