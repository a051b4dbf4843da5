-- uses: order_sightings
SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' ELSE 'conflict' END AS set_aside_for
FROM order_extracts ANTI JOIN order_sightings USING (order_id, extracted_at)
