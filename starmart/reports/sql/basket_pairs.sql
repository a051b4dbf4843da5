-- uses: basket_members
SELECT x.product_id AS a, y.product_id AS b, x.n_baskets AS baskets_a, y.n_baskets AS baskets_b, count(*) AS shared
FROM basket_members x JOIN basket_members y ON x.order_id = y.order_id AND x.product_id != y.product_id
GROUP BY ALL
