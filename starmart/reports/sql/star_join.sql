-- uses: fct_pedidos, least_customers, least_products, least_sellers, dim_data
SELECT
    f.*, customer_unique_id, customer_city, customer_state, product_category_name_english, product_weight_g,
    seller_city, seller_state, d.year, d.month, is_weekend
FROM fct_pedidos f
LEFT JOIN least_customers USING (customer_id)
LEFT JOIN least_products USING (product_id)
LEFT JOIN least_sellers USING (seller_id)
LEFT JOIN dim_data d ON date_day = order_date
