-- uses: orders_upsert
SELECT
    order_id, order_item_id, product_id, seller_id, customer_id, order_purchase_timestamp::DATE AS order_date,
    order_status, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
    CASE WHEN o.order_id IS NOT NULL
        THEN (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE
    END AS is_late_delivery,
    price, freight_value, price + freight_value AS total_item_value
FROM raw_order_items LEFT JOIN orders_upsert o USING (order_id)
