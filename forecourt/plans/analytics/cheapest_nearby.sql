-- The cheapest rival within 5 km, found by measuring every pair.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), located AS (
    SELECT code, name, brand, is_adblue_available, location.latitude AS latitude, location.longitude AS longitude
    FROM stations
    WHERE location.latitude BETWEEN -45 AND -10 AND location.longitude BETWEEN 110 AND 155
), offers AS (
    SELECT code, latitude, longitude, fuel_code, last(price ORDER BY updated_at, report_id) AS price
    FROM located JOIN usable ON name = station_name GROUP BY ALL
), rivals AS (
    SELECT a.code, fuel_code, b.code AS rival_code, b.price AS rival_price,
           2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM offers a JOIN offers b USING (fuel_code) WHERE a.code != b.code AND distance_km <= 5
)
SELECT code, fuel_code, price, count(rival_code) OVER (PARTITION BY code, fuel_code) AS rival_count,
       rival_code, rival_price, distance_km
FROM offers LEFT JOIN rivals USING (code, fuel_code)
QUALIFY row_number() OVER (PARTITION BY code, fuel_code ORDER BY rival_price, rival_code) = 1
