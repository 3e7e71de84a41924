-- uses: document_words, corpus_vocabulary
WITH width AS (
    SELECT len(embedding) AS d FROM embeddings WHERE len(embedding) > 0
    GROUP BY d ORDER BY count(*) DESC, d LIMIT 1
), vectors AS (
    SELECT word, embedding::DOUBLE[] AS vector, (SELECT d FROM width) AS d
    FROM corpus_vocabulary LEFT JOIN (
        SELECT * FROM embeddings
        WHERE len(embedding) = (SELECT d FROM width)
            AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ) ON token = vec_id
), norms AS (
    SELECT word, vector IS NOT NULL AS known, [
        list_sum([
            pow(coalesce(vector[i + 1], 0)
                + if(i % 2 = 0, sin(s / pow(10000, 2 * i / d)), cos(s / pow(10000, 2 * i / d))), 2)
            FOR i IN range(d)
        ]) FOR s IN range(4)
    ] AS in_slot
    FROM vectors
), frames AS (
    SELECT lang, lead(known, 4) OVER s AS target_known,
        in_slot[1] + lead(in_slot[2], 1) OVER s + lead(in_slot[3], 2) OVER s
            + lead(in_slot[4], 3) OVER s AS norm
    FROM document_words JOIN norms USING (word)
    WINDOW s AS (PARTITION BY doc_id ORDER BY pos)
)
SELECT lang, count(*) AS examples, count(*) FILTER (NOT target_known) AS unknown_targets,
    avg(norm) AS mean_squared_norm
FROM frames
WHERE target_known IS NOT NULL
GROUP BY lang
