-- uses: fct_pedidos, fct_pagamentos
SELECT * FROM (
    SELECT 'fct_pedidos', 'product_id', order_id, order_item_id, product_id
    FROM fct_pedidos ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'fct_pedidos', 'seller_id', order_id, order_item_id, seller_id
    FROM fct_pedidos ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'fct_pedidos', 'customer_id', order_id, order_item_id, customer_id
    FROM fct_pedidos ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'fct_pagamentos', 'order_id', order_id, payment_sequential, order_id
    FROM fct_pagamentos ANTI JOIN raw_orders USING (order_id)
) AS orphans (table_name, column_name, order_id, sequence_no, missing_value)
WHERE missing_value IS NOT NULL
