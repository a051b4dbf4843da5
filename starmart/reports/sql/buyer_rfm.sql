-- uses: buyer_orders, order_paid_cents
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT
        customer_unique_id, DATE '2024-12-04' - max(order_purchase_timestamp)::DATE AS recency_days,
        count(*) AS n_orders, coalesce(sum(paid), 0)::BIGINT AS paid_cents
    FROM buyer_orders LEFT JOIN order_paid_cents USING (order_id)
    GROUP BY 1
)
