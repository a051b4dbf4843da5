-- uses: order_sightings
WITH calendar AS (
    SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE, INTERVAL 1 DAY))::DATE AS date_day
    FROM order_extracts
), standings AS (
    SELECT date_day, order_id, last(order_status ORDER BY extracted_at) AS order_status
    FROM calendar JOIN order_sightings ON extracted_at::DATE <= date_day
    GROUP BY 1, 2
)
SELECT s.date_day, s.order_status, count(*) AS n_orders, count(*) - count(y.order_id) AS n_entered
FROM standings s
LEFT JOIN standings y
    ON y.order_id = s.order_id AND y.date_day = s.date_day - 1 AND y.order_status IS NOT DISTINCT FROM s.order_status
GROUP BY ALL
