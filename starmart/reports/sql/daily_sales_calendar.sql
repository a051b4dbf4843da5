-- uses: fct_pedidos, dim_data
SELECT
    *,
    sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', date_day) ORDER BY date_day) AS revenue_month_to_date
FROM (
    SELECT
        date_day, is_weekend, count(order_date) AS n_items, count(DISTINCT order_id) AS n_orders,
        coalesce(sum(total_item_value), 0) AS revenue
    FROM dim_data LEFT JOIN fct_pedidos ON order_date = date_day
    GROUP BY ALL
)
