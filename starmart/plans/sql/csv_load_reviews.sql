-- uses: delivered_records, feed_loads
SELECT
    v[1] AS review_id, v[2] AS order_id, v[3]::BIGINT AS review_score, v[4] AS review_comment_title,
    v[5] AS review_comment_message, v[6]::TIMESTAMP AS review_creation_date,
    v[7]::TIMESTAMP AS review_answer_timestamp, arrived_at AS _loaded_at
FROM delivered_records
WHERE feed = 'order_reviews' AND reason IS NULL
    AND arrived_at = (SELECT max(arrived_at) FROM feed_loads WHERE feed = 'order_reviews' AND loadable)
