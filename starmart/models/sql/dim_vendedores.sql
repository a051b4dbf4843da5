-- uses: stg_sellers
SELECT * FROM stg_sellers
