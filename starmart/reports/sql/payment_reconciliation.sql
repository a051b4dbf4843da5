-- uses: item_cents, order_paid_cents
SELECT
    order_id, coalesce(due, 0) AS due_cents, coalesce(paid, 0) AS paid_cents,
    paid_cents - due_cents AS difference_cents,
    CASE
        WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
        WHEN paid - due > 1 THEN 'overpaid' WHEN paid - due < -1 THEN 'underpaid'
    END AS issue
FROM (SELECT order_id, sum(price_cents + freight_cents)::BIGINT AS due FROM item_cents GROUP BY 1)
FULL JOIN order_paid_cents USING (order_id)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
