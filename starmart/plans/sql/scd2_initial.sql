-- uses: usable_orders
SELECT
    *, md5(order_id || '|2024-12-03T04:00:00') AS scd_id, TIMESTAMP '2024-12-03 04:00:00' AS updated_at,
    TIMESTAMP '2024-12-03 04:00:00' AS valid_from, NULL::TIMESTAMP AS valid_to
FROM usable_orders
