-- uses: split_rows, fold_rows, starred_reviews, cleaned_texts, clean_text_by_language, feed_texts_by_language
-- Every use of naive Bayes on word counts. The trials of one task share a vocabulary.
WITH in_english AS (
    SELECT 'stars' AS task, 0 AS trial, id, label, review_text, split = 'test' AS held_out
    FROM split_rows JOIN reviews ON review_id = id WHERE source = 'reviews'
    UNION ALL
    SELECT 'grid', trial, id, label, review_text, fold = trial
    FROM range(3) AS numbers(trial), fold_rows JOIN reviews ON review_id = id WHERE source = 'reviews'
    UNION ALL
    SELECT 'departments', 0, review_id, main_department, review_text, main_department IS NULL FROM reviews
    WHERE review_text IS NOT NULL
    UNION ALL
    SELECT 'feed', 0, review_id, star_class, review_text, false FROM starred_reviews
    UNION ALL
    SELECT 'feed', 0, message_id, NULL, review_text, true FROM feed_messages WHERE review_text IS NOT NULL
    UNION ALL
    SELECT 'without fold ' || left_out, 0, id, label, review_text, fold = left_out
    FROM range(5) AS numbers(left_out), fold_rows JOIN reviews ON review_id = id WHERE source = 'all reviews'
), trials AS (
    SELECT task, trial, id, label, cleaned_text, held_out FROM in_english JOIN cleaned_texts USING (review_text)
    UNION ALL
    SELECT 'stars in ' || lang, 0, id, label, cleaned_text, split = 'test'
    FROM split_rows JOIN clean_text_by_language ON review_id = id WHERE source = 'reviews'
    UNION ALL
    SELECT 'feed in ' || lang, 0, review_id, star_class, cleaned_text, false
    FROM starred_reviews JOIN clean_text_by_language USING (review_id)
    UNION ALL
    SELECT 'feed in ' || lang, 0, message_id, NULL, cleaned_text, true FROM feed_texts_by_language
), terms AS (
    SELECT cleaned_text, term, count(*) AS n
    FROM (
        SELECT cleaned_text, unnest(regexp_extract_all(lower(cleaned_text), '[\pL\pN_]{2,}')) AS term
        FROM (SELECT DISTINCT cleaned_text FROM trials)
    )
    GROUP BY ALL
), kept AS (
    SELECT task, term FROM trials JOIN terms USING (cleaned_text) WHERE NOT held_out GROUP BY task, term
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY sum(n) DESC, term) <= 5000
), cells AS (SELECT * EXCLUDE (cleaned_text) FROM trials JOIN terms USING (cleaned_text)
    JOIN kept USING (task, term)),
seen AS (SELECT task, trial, label AS class, term, sum(n) AS times FROM cells WHERE NOT held_out GROUP BY ALL),
classes AS (
    SELECT *, unnest(if(task = 'grid', [0.01, 0.1, 1, 10], [1]))::DOUBLE AS alpha
    FROM (SELECT task, trial, label AS class, count(*) AS size FROM trials WHERE NOT held_out GROUP BY ALL)
    LEFT JOIN (SELECT task, trial, class, sum(times) AS total FROM seen GROUP BY ALL) USING (task, trial, class)
    LEFT JOIN (SELECT task, count(*) AS width FROM kept GROUP BY task) USING (task)
), scores AS (
    SELECT task, trial, alpha, id, trials.label, class,
        ln(size) + coalesce(sum(n * ln((coalesce(times, 0) + alpha) / (coalesce(total, 0) + alpha * width))),
            0) AS score
    FROM trials JOIN classes USING (task, trial) LEFT JOIN cells USING (task, trial, id, held_out)
    LEFT JOIN seen USING (task, trial, class, term)
    WHERE held_out GROUP BY task, trial, alpha, id, trials.label, class, size
)
SELECT task, trial, alpha, id, label AS actual, first(class ORDER BY round(score - best, 9) DESC, class) AS predicted,
    1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY task, trial, alpha, id) AS best FROM scores)
GROUP BY task, trial, alpha, id, label
