-- uses: fct_pedidos, least_customers
SELECT
    period_level, period_start, grouping(customer_state) = 1 AS all_states, customer_state, count(*) AS n_items,
    count(DISTINCT order_id) AS n_orders, coalesce(sum(total_item_value), 0) AS revenue
FROM (
    SELECT *, CASE WHEN period_level != 'all' THEN date_trunc(period_level, order_date)::DATE END AS period_start
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level FROM fct_pedidos)
    LEFT JOIN least_customers USING (customer_id)
)
GROUP BY period_level, period_start, ROLLUP (customer_state)
