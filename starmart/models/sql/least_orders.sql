-- uses: stg_orders
SELECT * FROM stg_orders o
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY o) = 1
