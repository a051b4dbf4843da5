-- uses: fct_pedidos
SELECT 'order_id' AS column_name, * FROM fct_pedidos WHERE order_id IS NULL
UNION ALL SELECT 'order_item_id', * FROM fct_pedidos WHERE order_item_id IS NULL
