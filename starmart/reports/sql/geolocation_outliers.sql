-- uses: stg_geolocation
WITH points AS (
    SELECT
        *, geolocation_lat AS lat, geolocation_lng AS lng, abs(lat) <= 90 AND abs(lng) <= 180 AS valid,
        median(CASE WHEN valid THEN lat END) OVER area AS centre_lat,
        median(CASE WHEN valid THEN lng END) OVER area AS centre_lng
    FROM stg_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    WINDOW area AS (PARTITION BY geolocation_zip_code_prefix)
), measured AS (
    SELECT
        *,
        [
            2 * 6371 * asin(sqrt(least(1,
                sin(radians(centre_lat - p[1]) / 2) ^ 2
                + cos(radians(p[1])) * cos(radians(centre_lat)) * sin(radians(centre_lng - p[2]) / 2) ^ 2
            )))
            FOR p IN [[lat, lng], [lng, lat]] IF valid AND abs(p[1]) <= 90
        ] AS km
    FROM points
)
SELECT
    COLUMNS('^geolocation_'), km[1] AS distance_km,
    CASE WHEN NOT valid THEN 'invalid' WHEN km[2] <= 50 THEN 'swapped' ELSE 'far' END AS issue
FROM measured
WHERE NOT valid OR km[1] > 50
