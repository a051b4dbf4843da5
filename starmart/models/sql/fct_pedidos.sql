-- uses: stg_order_items, stg_orders
SELECT
    order_id, order_item_id, product_id, seller_id, customer_id, order_purchase_timestamp::DATE AS order_date,
    order_status, delivery_days, is_late_delivery, price, freight_value, total_item_value
FROM stg_order_items LEFT JOIN stg_orders USING (order_id)
