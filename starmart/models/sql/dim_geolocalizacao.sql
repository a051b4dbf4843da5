-- uses: stg_geolocation
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    avg(geolocation_lat) AS latitude,
    avg(geolocation_lng) AS longitude,
    first(geolocation_city ORDER BY city_votes DESC, geolocation_city NULLS LAST) AS city,
    first(geolocation_state ORDER BY state_votes DESC, geolocation_state NULLS LAST) AS state
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_votes,
        count(*) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_votes
    FROM stg_geolocation
)
GROUP BY 1
