-- uses: delivered_records
SELECT
    arrived_at, file_no, v[1] AS order_id, v[2] AS customer_id, v[3] AS order_status,
    v[4]::TIMESTAMP AS order_purchase_timestamp, v[5]::TIMESTAMP AS order_approved_at,
    v[6]::TIMESTAMP AS order_delivered_carrier_date, v[7]::TIMESTAMP AS order_delivered_customer_date,
    v[8]::TIMESTAMP AS order_estimated_delivery_date
FROM delivered_records
WHERE feed = 'orders' AND reason IS NULL
