-- uses: delivered_records, feed_loads
SELECT
    v[1] AS order_id, v[2]::BIGINT AS order_item_id, v[3] AS product_id, v[4] AS seller_id,
    v[5]::TIMESTAMP AS shipping_limit_date, v[6]::DOUBLE AS price, v[7]::DOUBLE AS freight_value,
    arrived_at AS _loaded_at
FROM delivered_records
WHERE feed = 'order_items' AND reason IS NULL
    AND arrived_at = (SELECT max(arrived_at) FROM feed_loads WHERE feed = 'order_items' AND loadable)
