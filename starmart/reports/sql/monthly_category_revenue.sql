-- uses: star_join
SELECT
    s.year, s.month, product_category_name_english AS category, count(*) AS n_items,
    count(DISTINCT order_id) AS n_orders, coalesce(sum(total_item_value), 0) AS revenue,
    count(*) FILTER (is_late_delivery) AS late_items
FROM star_join s
GROUP BY ALL
