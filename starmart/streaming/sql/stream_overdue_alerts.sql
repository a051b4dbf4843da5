-- uses: order_sightings
WITH judged AS (
    SELECT
        *,
        order_delivered_customer_date IS NULL AND (order_estimated_delivery_date < extracted_at) IS TRUE
            AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AS overdue
    FROM order_sightings
), raised AS (
    SELECT * FROM judged WHERE overdue QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at) = 1
)
SELECT
    order_id, extracted_at AS alerted_at, order_status, order_estimated_delivery_date,
    (
        SELECT min(j.extracted_at) FROM judged j
        WHERE j.order_id = r.order_id AND j.extracted_at > r.extracted_at AND NOT j.overdue
    ) AS cleared_at
FROM raised r
