-- uses: feed_predictions
SELECT *, list_avg([e * e FOR e IN errors]) AS loss, list_max(errors) AS max_error
FROM (
    SELECT *, [abs(pair[1] - pair[2]) FOR pair IN list_zip(prediction, label)] AS errors
    FROM feed_predictions
    WHERE target IS NOT NULL
)
