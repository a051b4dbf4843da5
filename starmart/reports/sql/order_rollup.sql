-- uses: fct_pedidos, fct_pagamentos
SELECT order_id, coalesce(i.n, 0) AS n_items, items_value, coalesce(p.n, 0) AS n_payments, paid_value
FROM (SELECT order_id, count(*) AS n, sum(total_item_value) AS items_value FROM fct_pedidos GROUP BY 1) i
FULL JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS paid_value FROM fct_pagamentos GROUP BY 1) p
    USING (order_id)
WHERE order_id IS NOT NULL
