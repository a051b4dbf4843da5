-- uses: least_orders, least_customers, least_sellers
SELECT
    seller_state, customer_state, count(*) AS n_shipments, avg(delivery_days) AS avg_days,
    list_sort(list(delivery_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days,
    avg(is_late_delivery::INT) AS late_share
FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL)
JOIN least_orders USING (order_id)
LEFT JOIN least_customers USING (customer_id)
LEFT JOIN least_sellers USING (seller_id)
WHERE delivery_days IS NOT NULL
GROUP BY 1, 2
