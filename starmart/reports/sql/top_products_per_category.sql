-- uses: item_cents, least_products
SELECT
    product_category_name_english AS category,
    row_number() OVER (PARTITION BY product_category_name_english ORDER BY sum(price_cents) DESC, product_id)
        AS sales_rank,
    product_id, count(*) AS n_items, sum(price_cents)::BIGINT AS sales_cents
FROM item_cents LEFT JOIN least_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_category_name_english, product_id
QUALIFY sales_rank <= 10
