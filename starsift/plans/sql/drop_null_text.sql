-- uses: project_columns
SELECT * FROM project_columns WHERE review_text IS NOT NULL
