-- uses: starred_reviews
-- The two sets of examples that are split and folded by the same rules.
SELECT 'reviews' AS source, review_id AS id, star_class AS label FROM starred_reviews
UNION ALL
SELECT 'vectors', sample_id, class_label FROM labelled_vectors
WHERE class_label IS NOT NULL AND len(features) = 64 AND len([x FOR x IN features IF isfinite(x)]) = 64
