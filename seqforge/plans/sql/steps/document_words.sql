SELECT doc_id, lang, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word
FROM (SELECT doc_id, lang, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM documents)
