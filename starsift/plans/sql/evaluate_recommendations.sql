-- uses: user_histories, neighbour_lists
WITH visible AS (SELECT * FROM user_histories WHERE NOT is_latest),
variants AS (SELECT unnest(['with_sentiment', 'content_only']) AS variant),
scored AS (
    SELECT variant, reviewer_name, candidate AS product,
        sum(similarity) / (history_size - 1) * if(variant = 'with_sentiment', (1 + compound) / 2, 1) AS score
    FROM variants, visible JOIN neighbour_lists USING (product)
    GROUP BY variant, reviewer_name, candidate, history_size, compound
), offers AS (
    SELECT *, row_number() OVER (PARTITION BY variant, reviewer_name ORDER BY round(score, 9) DESC, product) AS rank
    FROM scored ANTI JOIN visible USING (reviewer_name, product) QUALIFY rank <= 10
), hidden AS (SELECT * FROM variants LEFT JOIN user_histories ON is_latest AND history_size > 1)
SELECT variant, count(reviewer_name) AS n_reviewers, count(rank) AS n_hits, n_hits / nullif(n_reviewers, 0) AS hit_rate,
    coalesce(sum(1 / rank), 0) / nullif(n_reviewers, 0) AS mean_reciprocal_rank
FROM hidden LEFT JOIN offers USING (variant, reviewer_name, product) GROUP BY variant
