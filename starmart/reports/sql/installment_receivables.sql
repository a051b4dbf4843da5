-- uses: fct_pagamentos
WITH payments AS (
    SELECT
        payment_type, date_trunc('month', order_date) AS first_month, greatest(payment_installments, 1) AS n,
        if(isfinite(payment_value), (payment_value::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT, 0) AS total
    FROM fct_pagamentos
    WHERE order_date IS NOT NULL
), installments AS (
    SELECT
        payment_type, first_month, (first_month + INTERVAL (step) MONTH)::DATE AS due_month,
        total // n + CASE WHEN step = 0 THEN total % n ELSE 0 END AS part
    FROM (SELECT *, unnest(range(n)) AS step FROM payments)
)
SELECT
    *,
    (
        SELECT coalesce(sum(part), 0)::BIGINT FROM installments later
        WHERE later.payment_type IS NOT DISTINCT FROM months.payment_type
            AND later.first_month <= months.due_month AND later.due_month > months.due_month
    ) AS outstanding_cents
FROM (
    SELECT payment_type, due_month, count(*) AS n_installments, sum(part)::BIGINT AS due_cents
    FROM installments
    GROUP BY ALL
) months
