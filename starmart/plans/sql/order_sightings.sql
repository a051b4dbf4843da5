SELECT * FROM (SELECT DISTINCT * FROM order_extracts WHERE order_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY order_id, extracted_at) = 1
