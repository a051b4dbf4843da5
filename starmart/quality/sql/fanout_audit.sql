SELECT
    table_name, count(m) AS input_rows, (coalesce(sum(m), 0) + count(*) FILTER (m = 0))::BIGINT AS output_rows,
    count(*) FILTER (m = 0) AS unmatched_rows, count(*) FILTER (m > 1) AS multiplied_rows,
    CASE WHEN table_name != 'dim_produtos' THEN coalesce(sum((m - 1) * amount) FILTER (m > 1), 0) END AS excess_amount
FROM (SELECT unnest(['fct_pedidos', 'fct_pagamentos', 'dim_produtos']) AS table_name)
LEFT JOIN (
    SELECT 'fct_pedidos', price + freight_value, (SELECT count(*) FROM raw_orders o WHERE o.order_id = i.order_id)
    FROM raw_order_items i
    UNION ALL SELECT 'fct_pagamentos', payment_value, (SELECT count(*) FROM raw_orders o WHERE o.order_id = p.order_id)
    FROM raw_order_payments p
    UNION ALL SELECT 'dim_produtos', NULL,
        (SELECT count(*) FROM raw_product_category_translation WHERE string_field_0 = product_category_name)
    FROM raw_products
) AS inputs (table_name, amount, m) USING (table_name)
GROUP BY 1
