SELECT feature, coalesce(max(value) FILTER (place = 1), 0) AS value_a,
    coalesce(max(value) FILTER (place = 2), 0) AS value_b
FROM (SELECT feature, if(isnan(feature_value), NULL, feature_value) AS value,
    dense_rank() OVER (ORDER BY movie_id) AS place FROM movie_features)
GROUP BY feature
