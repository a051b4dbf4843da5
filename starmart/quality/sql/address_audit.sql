-- uses: dim_geolocalizacao
SELECT
    p.*, g.city AS expected_city, g.state AS expected_state,
    CASE
        WHEN p.zip_code_prefix IS NULL THEN 'no_prefix'
        WHEN g.zip_code_prefix IS NULL THEN 'unknown_prefix'
        WHEN trim(lower(strip_accents(p.state)), ' ') IS DISTINCT FROM trim(lower(strip_accents(g.state)), ' ')
            THEN 'state_differs'
        WHEN trim(lower(strip_accents(p.city)), ' ') IS DISTINCT FROM trim(lower(strip_accents(g.city)), ' ')
            THEN 'city_differs'
    END AS issue
FROM (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_city, customer_state FROM raw_customers
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM raw_sellers
) AS p (party, party_id, zip_code_prefix, city, state)
LEFT JOIN dim_geolocalizacao g ON p.zip_code_prefix = g.zip_code_prefix
WHERE issue IS NOT NULL
