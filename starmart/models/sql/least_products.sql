-- uses: dim_produtos
SELECT * FROM dim_produtos p
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY p) = 1
