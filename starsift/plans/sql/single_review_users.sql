SELECT count(*) AS n_reviewers, count(*) FILTER (n = 1) AS n_single
FROM (SELECT count(*) AS n FROM reviews WHERE reviewer_name IS NOT NULL GROUP BY reviewer_name)
