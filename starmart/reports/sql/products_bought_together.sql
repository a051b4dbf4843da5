-- uses: basket_pairs
SELECT
    a AS product_a, b AS product_b, shared AS n_orders,
    shared / baskets_a AS confidence_a, shared / baskets_b AS confidence_b,
    shared * (SELECT count(DISTINCT order_id) FROM basket_members) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE a < b AND shared >= 2
