-- The addresses of joined rows that have no latitude.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
)
SELECT DISTINCT r.address
FROM price_reports r LEFT JOIN register ON name = station_name
WHERE latitude IS NULL AND r.address IS NOT NULL
