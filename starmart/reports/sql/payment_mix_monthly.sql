-- uses: fct_pagamentos
SELECT *, paid_value / nullif(sum(paid_value) OVER (PARTITION BY order_month), 0) AS value_share
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, payment_type, count(*) AS n_payments,
        count(DISTINCT order_id) AS n_orders, coalesce(sum(payment_value), 0) AS paid_value,
        avg(payment_installments) AS avg_installments
    FROM fct_pagamentos
    GROUP BY ALL
)
