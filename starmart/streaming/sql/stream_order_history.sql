-- uses: snapshot_order_status
SELECT
    order_id, row_number() OVER (PARTITION BY order_id ORDER BY valid_from) AS version_no,
    order_status, order_delivered_customer_date, valid_from, valid_to
FROM snapshot_order_status
