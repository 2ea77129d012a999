-- uses: cleaned_texts
SELECT review_text, term, count(*) AS n
FROM (SELECT review_text, unnest(regexp_extract_all(lower(cleaned_text), '[\pL\pN_]{2,}')) AS term FROM cleaned_texts)
GROUP BY ALL
