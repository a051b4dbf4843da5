-- uses: least_orders, least_customers, least_sellers, postal_centres
SELECT
    floor(km / 250)::BIGINT * 250 AS band_km, count(*) AS n_items, avg(km) AS avg_km,
    avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM (
    SELECT
        freight_value, delivery_days,
        2 * 6371 * asin(sqrt(
            sin(radians(c.lat - s.lat) / 2) ^ 2
            + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ^ 2
        )) AS km
    FROM raw_order_items
    LEFT JOIN least_orders USING (order_id)
    LEFT JOIN least_customers USING (customer_id)
    LEFT JOIN least_sellers USING (seller_id)
    LEFT JOIN postal_centres c ON c.prefix = customer_zip_code_prefix
    LEFT JOIN postal_centres s ON s.prefix = seller_zip_code_prefix
)
GROUP BY 1
