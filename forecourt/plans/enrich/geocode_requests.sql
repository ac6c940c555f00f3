-- One request per address whose reports lack a latitude.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
)
SELECT r.address, count(DISTINCT report_id) AS report_count,
       'https://geo.example/search?q=' || replace(url_encode(r.address), '%20', '+') || '&format=json' AS request_url,
       r.address IN (SELECT address FROM geocode_responses WHERE status < 400) AS answered
FROM price_reports r LEFT JOIN register ON name = station_name
WHERE latitude IS NULL AND r.address IS NOT NULL
GROUP BY r.address
