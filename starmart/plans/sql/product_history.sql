-- uses: delivered_records, feed_loads
WITH products AS (
    SELECT DISTINCT
        arrived_at, v[1] AS product_id, v[2] AS product_category_name, v[6]::DOUBLE AS product_weight_g,
        v[5]::BIGINT AS product_photos_qty, [v[3], v[4], v[7], v[8], v[9]]::BIGINT[] AS other_columns
    FROM delivered_records JOIN feed_loads USING (arrived_at, feed)
    WHERE feed = 'products' AND loadable AND reason IS NULL AND v[1] IS NOT NULL
), usable AS (
    SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY arrived_at, product_id) = 1
), openings AS (
    SELECT * FROM usable
    WINDOW w AS (PARTITION BY product_id ORDER BY arrived_at)
    QUALIFY row_number() OVER w = 1
        OR product_category_name IS DISTINCT FROM lag(product_category_name) OVER w
        OR product_weight_g IS DISTINCT FROM lag(product_weight_g) OVER w
)
SELECT
    product_id, product_category_name, product_weight_g, product_photos_qty, arrived_at AS valid_from,
    lead(arrived_at) OVER (PARTITION BY product_id ORDER BY arrived_at) AS valid_to
FROM openings
