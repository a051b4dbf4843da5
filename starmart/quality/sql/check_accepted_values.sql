SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, order_status AS bad_value, count(*) AS n_rows
FROM raw_orders
WHERE order_status NOT IN ('created', 'approved', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
GROUP BY order_status
UNION ALL
SELECT 'stg_order_payments', 'payment_type', payment_type, count(*)
FROM raw_order_payments
WHERE payment_type NOT IN ('credit_card', 'debit_card', 'bank_slip', 'transfer', 'voucher')
GROUP BY payment_type
UNION ALL
SELECT 'stg_order_reviews', 'review_score', review_score::VARCHAR, count(*)
FROM raw_order_reviews
WHERE review_score NOT BETWEEN 1 AND 5
GROUP BY review_score
