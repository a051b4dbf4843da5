SELECT * EXCLUDE (_loaded_at)
    RENAME (product_name_lenght AS product_name_length, product_description_lenght AS product_description_length)
FROM raw_products
