-- uses: sentiment_scores
WITH scores AS (SELECT compound::DECIMAL(18, 8) AS value FROM sentiment_scores WHERE compound IS NOT NULL),
span AS (
    SELECT if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low, max(value) + margin AS high
    FROM scores HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, low + (high - low) * 0.05 * bin::INT AS bin_low, bin_low + (high - low) * 0.05 AS bin_high
    FROM span, range(20) AS numbers(bin)
)
SELECT bin, bin_low::DOUBLE AS bin_low, bin_high::DOUBLE AS bin_high, count(value) AS n
FROM bins LEFT JOIN scores ON value >= bin_low AND (value < bin_high OR bin = 19) GROUP BY ALL
