-- uses: quality_report, dim_data, dim_geolocalizacao, scd2_initial
SELECT
    layer, object_name, row_count, amount, count(failures) AS checks_run,
    count(*) FILTER (failures > 0) AS checks_failed, coalesce(sum(failures), 0)::BIGINT AS failures
FROM (
    SELECT 'staging', 'stg_orders', count(*), NULL::DOUBLE FROM raw_orders
    UNION ALL SELECT 'staging', 'stg_customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'staging', 'stg_order_items', count(*), NULL FROM raw_order_items
    UNION ALL SELECT 'staging', 'stg_products', count(*), NULL FROM raw_products
    UNION ALL SELECT 'staging', 'stg_sellers', count(*), NULL FROM raw_sellers
    UNION ALL SELECT 'staging', 'stg_order_payments', count(*), NULL FROM raw_order_payments
    UNION ALL SELECT 'staging', 'stg_order_reviews', count(*), NULL FROM raw_order_reviews
    UNION ALL SELECT 'staging', 'stg_geolocation', count(*), NULL FROM stg_geolocation
    UNION ALL SELECT 'staging', 'stg_product_category_translation', count(*), NULL FROM raw_product_category_translation
    UNION ALL SELECT 'marts', 'fct_pedidos', count(*), sum(total_item_value) FROM fct_pedidos
    UNION ALL SELECT 'marts', 'fct_pagamentos', count(*), sum(payment_value) FROM fct_pagamentos
    UNION ALL SELECT 'marts', 'dim_clientes', count(*), NULL FROM dim_clientes
    UNION ALL SELECT 'marts', 'dim_vendedores', count(*), NULL FROM dim_vendedores
    UNION ALL SELECT 'marts', 'dim_produtos', count(*), NULL FROM dim_produtos
    UNION ALL SELECT 'marts', 'dim_data', count(*), NULL FROM dim_data
    UNION ALL SELECT 'marts', 'dim_geolocalizacao', count(*), NULL FROM dim_geolocalizacao
    UNION ALL SELECT 'snapshots', 'snapshot_order_status', count(*), NULL FROM scd2_initial
) AS objects (layer, object_name, row_count, amount)
LEFT JOIN quality_report ON table_name = object_name
GROUP BY 1, 2, 3, 4
