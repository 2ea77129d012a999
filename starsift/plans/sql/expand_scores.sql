-- uses: project_columns, cleaned_scores
SELECT * EXCLUDE (review_text, sentiment) FROM project_columns JOIN cleaned_scores USING (review_text)
