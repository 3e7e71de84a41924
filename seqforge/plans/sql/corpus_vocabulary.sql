-- uses: document_words
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INTEGER AS token,
    count(*) AS frequency
FROM document_words
GROUP BY word
