SELECT * EXCLUDE (_loaded_at), (review_score <= 2) IS TRUE AS is_negative_review FROM raw_order_reviews
