-- uses: stg_geolocation
SELECT geolocation_zip_code_prefix AS prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM stg_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1
HAVING isfinite(lat) AND isfinite(lng)
