-- uses: feed_predictions, candidate_tokens
WITH compared AS (
    SELECT seq_id, token, word,
        if(list_dot_product(prediction, prediction) = 0, 0,
            list_cosine_similarity(prediction, embedding)) AS similarity
    FROM feed_predictions JOIN candidate_tokens ON target IS NULL
)
SELECT seq_id, row_number() OVER closest::INTEGER AS rank, token, word, similarity
FROM compared
WINDOW closest AS (PARTITION BY seq_id ORDER BY round(similarity, 9) DESC, token)
QUALIFY rank <= 5
