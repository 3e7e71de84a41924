-- uses: document_words, corpus_vocabulary
SELECT doc_id AS seq_id, pos, token FROM document_words JOIN corpus_vocabulary USING (word)
