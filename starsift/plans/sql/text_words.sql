-- uses: cleaned_texts
SELECT * FROM (SELECT review_text, unnest(string_split(cleaned_text, ' ')) AS word FROM cleaned_texts) WHERE word != ''
