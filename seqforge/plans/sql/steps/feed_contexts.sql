-- Every four neighbouring tokens with their vectors. A sequence's last context has no target.
-- uses: embedding_lookup, slot_encoding
WITH frames AS (
    SELECT seq_id, pos, list(token) OVER s AS tokens, list(known) OVER s AS flags,
        list(embedding) OVER s AS vectors, (SELECT encoding FROM slot_encoding) AS encoding
    FROM embedding_lookup
    WINDOW s AS (PARTITION BY seq_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
SELECT seq_id, pos, tokens[:4] AS context, tokens[5] AS target, flags[5] AS target_known,
    len([f FOR f IN flags[:4] IF NOT f])::INTEGER AS unknown_context,
    vectors[:4] AS context_vectors,
    [pair[1] + pair[2] FOR pair IN list_zip(flatten(vectors[:4]), encoding)] AS features,
    vectors[5] AS label
FROM frames
WHERE len(tokens) >= 4
