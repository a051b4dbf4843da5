-- uses: order_sightings, snapshot_order_status
SELECT
    run AS extracted_at, source_rows, source_rows - rows_kept AS rows_set_aside, opened - closed AS new_orders,
    closed AS changed_orders, seen - opened AS unchanged_orders, known - seen AS absent_orders, total_versions
FROM (
    SELECT
        *,
        (SELECT count(*) FROM order_extracts JOIN order_sightings USING (order_id, extracted_at)
            WHERE extracted_at = run) AS rows_kept,
        (SELECT count(*) FROM order_sightings WHERE extracted_at = run) AS seen,
        (SELECT count(DISTINCT order_id) FROM order_sightings WHERE extracted_at <= run) AS known,
        (SELECT count(*) FROM snapshot_order_status WHERE valid_from = run) AS opened,
        (SELECT count(*) FROM snapshot_order_status WHERE valid_to = run) AS closed,
        (SELECT count(*) FROM snapshot_order_status WHERE valid_from <= run) AS total_versions
    FROM (SELECT extracted_at AS run, count(*) AS source_rows FROM order_extracts GROUP BY 1)
)
