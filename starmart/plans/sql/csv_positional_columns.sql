-- uses: delivered_records
SELECT arrived_at, v[1] AS product_category_name, v[2] AS product_category_name_english
FROM delivered_records
WHERE feed = 'product_category_translation' AND reason IS NULL
