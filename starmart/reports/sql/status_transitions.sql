-- uses: order_sightings
WITH spells AS (
    SELECT * FROM order_sightings
    WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
), moves AS (
    SELECT
        order_id, lag(order_status) OVER v AS from_status, order_status AS to_status,
        (epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER v)) / 3.6e9 AS stayed
    FROM spells
    WINDOW v AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS n_orders,
    avg(stayed) AS avg_hours, max(stayed) AS max_hours
FROM moves
WHERE stayed IS NOT NULL
GROUP BY ALL
