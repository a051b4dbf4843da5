-- uses: stg_orders
SELECT order_id, delivery_days FROM stg_orders WHERE delivery_days < 0
