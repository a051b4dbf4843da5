-- uses: snapshot_order_status
SELECT i.order_id, order_item_id, seller_id, shipping_limit_date, order_status AS status_at_deadline, valid_from
FROM raw_order_items i
ASOF LEFT JOIN snapshot_order_status h ON i.order_id = h.order_id AND shipping_limit_date >= valid_from
WHERE i.order_id IN (SELECT order_id FROM snapshot_order_status)
