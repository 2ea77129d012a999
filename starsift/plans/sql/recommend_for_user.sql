-- uses: user_histories, neighbour_lists
WITH scored AS (
    SELECT reviewer_name, candidate, sum(similarity) / history_size AS affinity, affinity * (1 + compound) / 2 AS score
    FROM user_histories JOIN neighbour_lists USING (product) GROUP BY reviewer_name, candidate, history_size, compound
)
SELECT reviewer_name, row_number() OVER (PARTITION BY reviewer_name ORDER BY round(score, 9) DESC,
    candidate)::INT AS rank,
    candidate.*, affinity, score
FROM scored
WHERE NOT EXISTS (FROM user_histories h WHERE h.reviewer_name = scored.reviewer_name AND h.product = scored.candidate)
QUALIFY rank <= 10
