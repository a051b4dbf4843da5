SELECT
    *,
    if(isfinite(price), (price::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT, 0) AS price_cents,
    if(isfinite(freight_value), (freight_value::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT, 0) AS freight_cents
FROM raw_order_items
