-- uses: item_cents, order_paid_cents
WITH parts AS (
    SELECT order_id, seller_id, sum(price_cents + freight_cents) AS cents, coalesce(any_value(paid), 0) AS total
    FROM item_cents LEFT JOIN order_paid_cents USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY 1, 2
), weighted AS (
    SELECT *, CASE WHEN max(cents) OVER (PARTITION BY order_id) <= 0 THEN 1 ELSE greatest(cents, 0) END AS weight
    FROM parts
), floored AS (
    SELECT *, (total * weight % weights + weights) % weights AS rest, (total * weight - rest) // weights AS whole
    FROM (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS weights FROM weighted)
)
SELECT
    order_id, seller_id, cents::BIGINT AS item_cents,
    whole::BIGINT + (
        row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, seller_id NULLS LAST)
        <= total - sum(whole) OVER (PARTITION BY order_id)
    )::BIGINT AS allocated_cents
FROM floored
