-- uses: usable_orders, order_sightings
SELECT * RENAME (extracted_at AS last_extracted_at)
FROM (SELECT * FROM order_sightings UNION ALL BY NAME SELECT * FROM usable_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST) = 1
