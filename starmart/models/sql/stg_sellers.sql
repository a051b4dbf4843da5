SELECT * EXCLUDE (_loaded_at) FROM raw_sellers
