SELECT
    order_id, payment_sequential, payment_type, payment_installments,
    order_purchase_timestamp::DATE AS order_date, payment_value
FROM raw_order_payments LEFT JOIN raw_orders USING (order_id)
