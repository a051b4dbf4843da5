-- uses: buyer_orders
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_buyers
    FROM (SELECT customer_unique_id, min(order_month) AS cohort_month FROM buyer_orders GROUP BY 1)
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_month) AS months_since, count(*) AS n_orders,
    count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers, active_buyers / cohort_buyers AS retention
FROM buyer_orders JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_buyers
