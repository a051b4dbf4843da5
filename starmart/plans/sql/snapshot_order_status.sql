-- uses: order_sightings
SELECT
    * EXCLUDE (extracted_at),
    md5(order_id || '|' || replace(strftime(extracted_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')) AS scd_id,
    extracted_at AS updated_at,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM (
    SELECT * FROM order_sightings
    WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER w
        OR order_delivered_customer_date IS DISTINCT FROM lag(order_delivered_customer_date) OVER w
)
