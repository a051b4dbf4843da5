-- uses: stg_orders, dim_clientes, dim_vendedores, check_unique, check_unique_combination, check_relationships, check_accepted_range
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'stg_orders', 'unique', 'order_id', count(*) FROM check_unique WHERE table_name = 'stg_orders'
    UNION ALL SELECT 'stg_orders', 'not_null', 'order_id', count(*) - count(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'non_negative', 'delivery_days', count(*) FROM stg_orders WHERE delivery_days < 0
    UNION ALL SELECT 'fct_pedidos', 'not_null', 'order_id', count(*) - count(order_id) FROM fct_pedidos
    UNION ALL SELECT 'fct_pedidos', 'not_null', 'order_item_id', count(*) - count(order_item_id) FROM fct_pedidos
    UNION ALL SELECT 'fct_pedidos', 'relationships', 'product_id', count(*)
        FROM check_relationships WHERE column_name = 'product_id'
    UNION ALL SELECT 'fct_pedidos', 'relationships', 'seller_id', count(*)
        FROM check_relationships WHERE column_name = 'seller_id'
    UNION ALL SELECT 'fct_pedidos', 'relationships', 'customer_id', count(*)
        FROM check_relationships WHERE column_name = 'customer_id'
    UNION ALL SELECT 'fct_pedidos', 'accepted_range', 'price', count(*)
        FROM check_accepted_range WHERE column_name = 'price'
    UNION ALL SELECT 'dim_clientes', 'unique', 'customer_id', count(*)
        FROM check_unique WHERE table_name = 'dim_clientes'
    UNION ALL SELECT 'dim_clientes', 'not_null', 'customer_id', count(*) - count(customer_id) FROM dim_clientes
    UNION ALL SELECT 'dim_produtos', 'unique', 'product_id', count(*)
        FROM check_unique WHERE table_name = 'dim_produtos'
    UNION ALL SELECT 'dim_produtos', 'not_null', 'product_id', count(*) - count(product_id) FROM dim_produtos
    UNION ALL SELECT 'dim_vendedores', 'unique', 'seller_id', count(*)
        FROM check_unique WHERE table_name = 'dim_vendedores'
    UNION ALL SELECT 'dim_vendedores', 'not_null', 'seller_id', count(*) - count(seller_id) FROM dim_vendedores
    UNION ALL SELECT 'fct_pagamentos', 'unique_combination', 'order_id,payment_sequential', count(*)
        FROM check_unique_combination WHERE table_name = 'fct_pagamentos'
    UNION ALL SELECT 'fct_pagamentos', 'not_null', 'order_id', count(*) - count(order_id) FROM fct_pagamentos
    UNION ALL SELECT 'fct_pagamentos', 'relationships', 'order_id', count(*)
        FROM check_relationships WHERE column_name = 'order_id'
    UNION ALL SELECT 'fct_pagamentos', 'accepted_range', 'payment_value', count(*)
        FROM check_accepted_range WHERE column_name = 'payment_value'
) AS checks (table_name, check_name, column_name, failures)
