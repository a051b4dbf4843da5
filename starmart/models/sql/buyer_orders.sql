-- uses: least_orders, least_customers
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS order_month
FROM least_orders JOIN least_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
