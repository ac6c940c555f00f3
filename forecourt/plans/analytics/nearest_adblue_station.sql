-- The nearest seller within 50 km, found by measuring every pair.
WITH located AS (
    SELECT code, name, brand, is_adblue_available, location.latitude AS latitude, location.longitude AS longitude
    FROM stations
    WHERE location.latitude BETWEEN -45 AND -10 AND location.longitude BETWEEN 110 AND 155
), sellers AS (
    SELECT a.code, b.code AS adblue_code,
           2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM located a JOIN located b ON b.is_adblue_available WHERE distance_km <= 50
)
SELECT code, adblue_code, distance_km
FROM located LEFT JOIN sellers USING (code) WHERE is_adblue_available IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY code ORDER BY distance_km, adblue_code) = 1
