-- uses: dim_produtos
SELECT table_name, column_name, id_value, count(*) AS occurrences
FROM (
    SELECT 'stg_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'dim_clientes', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'dim_produtos', 'product_id', product_id FROM dim_produtos
    UNION ALL SELECT 'dim_vendedores', 'seller_id', seller_id FROM raw_sellers
) AS ids (table_name, column_name, id_value)
GROUP BY 1, 2, 3
HAVING count(id_value) > 1
