SELECT
    *, (epoch_us(TIMESTAMP '2024-12-04 03:00:00') - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'orders', max(_loaded_at) FROM raw_orders
    UNION ALL SELECT 'customers', max(_loaded_at) FROM raw_customers
    UNION ALL SELECT 'order_items', max(_loaded_at) FROM raw_order_items
    UNION ALL SELECT 'products', max(_loaded_at) FROM raw_products
    UNION ALL SELECT 'sellers', max(_loaded_at) FROM raw_sellers
    UNION ALL SELECT 'order_payments', max(_loaded_at) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', max(_loaded_at) FROM raw_order_reviews
    UNION ALL SELECT 'geolocation', max(_loaded_at) FROM raw_geolocation
    UNION ALL SELECT 'product_category_translation', max(_loaded_at) FROM raw_product_category_translation
) AS stamps (table_name, max_loaded_at)
