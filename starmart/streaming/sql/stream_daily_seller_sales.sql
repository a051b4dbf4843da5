-- uses: fct_pedidos
SELECT
    order_date, seller_id, count(*) AS n_items, coalesce(sum(total_item_value), 0) AS revenue,
    count(*) FILTER (is_late_delivery) AS late_items
FROM fct_pedidos
GROUP BY ALL
