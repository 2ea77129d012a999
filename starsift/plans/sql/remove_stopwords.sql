-- uses: text_tokens
SELECT review_id, coalesce(string_agg(token, ' ' ORDER BY token_pos) FILTER (NOT is_stop), '') AS content_text
FROM reviews LEFT JOIN text_tokens USING (review_text) WHERE review_text IS NOT NULL GROUP BY review_id
