-- uses: dim_vendedores
SELECT * FROM dim_vendedores s
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY s) = 1
