-- uses: item_cents
SELECT
    * EXCLUDE (total),
    CASE
        WHEN total <= 0 THEN 'C'
        WHEN 5 * (cumulative_cents - sales_cents) < 4 * total THEN 'A'
        WHEN 20 * (cumulative_cents - sales_cents) < 19 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *, row_number() OVER w AS sales_rank, (sum(sales_cents) OVER w)::BIGINT AS cumulative_cents,
        sum(sales_cents) OVER () AS total
    FROM (SELECT seller_id, sum(price_cents)::BIGINT AS sales_cents FROM item_cents GROUP BY 1)
    WHERE seller_id IS NOT NULL
    WINDOW w AS (ORDER BY sales_cents DESC, seller_id)
)
