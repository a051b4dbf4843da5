-- uses: fct_pedidos, fct_pagamentos
SELECT table_name, order_id, sequence_no, count(*) AS occurrences
FROM (
    SELECT 'fct_pedidos', order_id, order_item_id FROM fct_pedidos
    UNION ALL SELECT 'fct_pagamentos', order_id, payment_sequential FROM fct_pagamentos
) AS pairs (table_name, order_id, sequence_no)
GROUP BY 1, 2, 3
HAVING count(*) > 1
