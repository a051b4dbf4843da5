WITH alike AS (
    -- Every raw row in one shape: its key and values as text, the number that must not be negative, its references.
    SELECT 'customers' AS t, [customer_id] AS k, to_json(r) AS v
    FROM (SELECT * EXCLUDE (_loaded_at) FROM raw_customers) r
    UNION ALL BY NAME
    SELECT 'sellers' AS t, [seller_id] AS k, to_json(r) AS v FROM (SELECT * EXCLUDE (_loaded_at) FROM raw_sellers) r
    UNION ALL BY NAME
    SELECT 'product_category_translation' AS t, [string_field_0] AS k, to_json([string_field_1]) AS v
    FROM raw_product_category_translation
    UNION ALL BY NAME
    SELECT 'products' AS t, [product_id] AS k, to_json(r) AS v
    FROM (SELECT * EXCLUDE (_loaded_at) REPLACE (product_weight_g + 0.0 AS product_weight_g) FROM raw_products) r
    UNION ALL BY NAME
    SELECT
        'orders' AS t, [order_id] AS k, to_json(r) AS v, customer_id,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::DOUBLE AS measure
    FROM (SELECT * EXCLUDE (_loaded_at) FROM raw_orders) r
    UNION ALL BY NAME
    SELECT
        'order_items' AS t, [order_id, order_item_id::VARCHAR] AS k,
        to_json((product_id, seller_id, shipping_limit_date, price + 0.0, freight_value + 0.0)) AS v,
        order_id, product_id, seller_id, price AS measure, price + freight_value AS amount
    FROM raw_order_items
    UNION ALL BY NAME
    SELECT
        'order_payments' AS t, [order_id, payment_sequential::VARCHAR] AS k,
        to_json((payment_type, payment_installments, payment_value + 0.0)) AS v,
        order_id, payment_value AS measure, payment_value AS amount
    FROM raw_order_payments
), own AS MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN list_count(k) < len(k) THEN 'null_key'
            WHEN count(DISTINCT v::VARCHAR) OVER w > 1 THEN 'conflict'
            WHEN row_number() OVER w > 1 THEN 'repeat'
            WHEN measure < 0 OR isnan(measure) THEN 'out_of_range'
        END AS fault
    FROM alike
    WINDOW w AS (PARTITION BY t, k)
), sound AS (
    SELECT t, k[1] AS id, customer_id FROM own WHERE fault IS NULL
), kept AS (
    SELECT t, id FROM sound WHERE customer_id IS NULL OR customer_id IN (SELECT id FROM sound WHERE t = 'customers')
)
SELECT
    t AS table_name,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM kept WHERE t = 'customers') THEN 'orphan'
        WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM kept WHERE t = 'orders') THEN 'orphan'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM kept WHERE t = 'products') THEN 'orphan'
        WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM kept WHERE t = 'sellers') THEN 'orphan'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows,
    sum(amount) AS amount
FROM own
GROUP BY ALL
