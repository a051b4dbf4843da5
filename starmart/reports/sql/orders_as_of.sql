-- uses: snapshot_order_status
SELECT as_of, order_id, order_status, order_delivered_customer_date, order_estimated_delivery_date, valid_from
FROM (VALUES (TIMESTAMP '2024-12-06 03:00:00'), (TIMESTAMP '2024-12-08 12:00:00')) AS moments (as_of)
JOIN snapshot_order_status ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
