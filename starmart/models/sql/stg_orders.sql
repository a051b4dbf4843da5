SELECT
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
    (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_late_delivery
FROM raw_orders
