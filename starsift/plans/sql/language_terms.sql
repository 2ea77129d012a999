-- uses: clean_text_by_language
SELECT review_id, lang, term, count(*) AS n
FROM (SELECT *, unnest(regexp_extract_all(lower(cleaned_text), '[\pL\pN_]{2,}')) AS term FROM clean_text_by_language)
GROUP BY ALL
