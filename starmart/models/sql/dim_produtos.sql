-- uses: stg_products
SELECT
    product_id, product_category_name,
    coalesce(string_field_1, product_category_name) AS product_category_name_english,
    p.* EXCLUDE (product_id, product_category_name)
FROM stg_products p LEFT JOIN raw_product_category_translation ON string_field_0 = product_category_name
