-- uses: fct_pedidos, fct_pagamentos
SELECT * FROM (
    SELECT 'fct_pedidos', 'price', order_id, order_item_id, price FROM fct_pedidos
    UNION ALL SELECT 'fct_pagamentos', 'payment_value', order_id, payment_sequential, payment_value FROM fct_pagamentos
) AS amounts (table_name, column_name, order_id, sequence_no, bad_value)
WHERE bad_value < 0 OR isnan(bad_value)
