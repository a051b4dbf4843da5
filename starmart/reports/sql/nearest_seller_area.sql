-- uses: least_customers, least_sellers, postal_centres
-- Compares every customer area with every seller area, which only a test can afford.
WITH c AS (
    SELECT prefix, lat, lng, count(*) AS n
    FROM least_customers JOIN postal_centres ON prefix = customer_zip_code_prefix
    GROUP BY ALL
), s AS (
    SELECT prefix, lat, lng, count(*) AS n
    FROM least_sellers JOIN postal_centres ON prefix = seller_zip_code_prefix
    GROUP BY ALL
), distances AS (
    SELECT
        c.prefix AS zip_code_prefix, c.n AS n_customers, s.prefix, s.n,
        2 * 6371 * asin(sqrt(
            sin(radians(c.lat - s.lat) / 2) ^ 2
            + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ^ 2
        )) AS km
    FROM c LEFT JOIN s ON true
)
SELECT
    zip_code_prefix, n_customers, first(prefix ORDER BY km, prefix) AS nearest_prefix, min(km) AS distance_km,
    coalesce(sum(n) FILTER (km <= 100), 0)::BIGINT AS sellers_within_100km
FROM distances
GROUP BY 1, 2
