-- uses: usable_orders, order_sightings
WITH latest AS (
    SELECT * EXCLUDE (extracted_at) FROM order_sightings
    WHERE extracted_at = (SELECT max(extracted_at) FROM order_extracts)
), judged AS (
    SELECT
        order_id, h AS stored, e AS sent,
        CASE
            WHEN h.order_id IS NULL THEN 'inserted'
            WHEN e.order_id IS NULL THEN 'absent'
            WHEN h.order_status IS DISTINCT FROM e.order_status
                OR h.order_delivered_customer_date IS DISTINCT FROM e.order_delivered_customer_date THEN 'changed'
            WHEN h IS DISTINCT FROM e THEN 'untracked'
            ELSE 'unchanged'
        END AS action
    FROM usable_orders h FULL JOIN latest e USING (order_id)
)
SELECT
    order_id, action, CASE WHEN action = 'changed' THEN 2 ELSE 1 END::BIGINT AS versions,
    kept.order_status, kept.order_delivered_customer_date, kept.order_estimated_delivery_date
FROM (SELECT *, CASE WHEN action IN ('inserted', 'changed') THEN sent ELSE stored END AS kept FROM judged)
