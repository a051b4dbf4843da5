SELECT * FROM (
    SELECT order_id, order_status, unnest([
        CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
        CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'handover_before_approval' END,
        CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivery_before_handover' END,
        CASE
            WHEN (order_delivered_customer_date IS NOT NULL) = ((order_status = 'delivered') IS TRUE) THEN NULL
            WHEN order_delivered_customer_date IS NULL THEN 'delivered_without_date'
            ELSE 'date_without_delivered'
        END
    ]) AS rule_name
    FROM raw_orders
)
WHERE rule_name IS NOT NULL
