SELECT
    order_id,
    sum(if(isfinite(payment_value), (payment_value::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT, 0))::BIGINT AS paid
FROM raw_order_payments
WHERE order_id IS NOT NULL
GROUP BY 1
