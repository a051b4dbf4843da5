SELECT order_id, issue, count(*) AS n_rows
FROM (
    SELECT order_id, 'items_without_order' AS issue FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT order_id, 'payments_without_order' FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT order_id, 'reviews_without_order' FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT order_id, 'order_without_items' FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL SELECT order_id, 'order_without_payments' FROM raw_orders ANTI JOIN raw_order_payments USING (order_id)
)
WHERE order_id IS NOT NULL
GROUP BY ALL
