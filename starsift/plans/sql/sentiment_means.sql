-- uses: score_values
SELECT score, avg(value) AS mean FROM score_values WHERE score != 'compound' GROUP BY score
