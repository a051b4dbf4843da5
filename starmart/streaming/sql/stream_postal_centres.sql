-- uses: stg_geolocation
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS n_points,
    avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
FROM stg_geolocation
GROUP BY 1
