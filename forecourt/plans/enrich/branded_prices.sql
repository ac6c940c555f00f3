-- Reports with their stations and the logo link of their brand.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
), hits AS (
    SELECT brand, json_array_length(body) > 0 AS has_hit, body ->> '$[0].name' AS hit_name, body ->> '$[0].icon' AS icon
    FROM (SELECT brand, CASE WHEN json_valid(body) THEN body END AS body FROM logo_searches WHERE status < 400)
)
SELECT report_id, fuel_code, updated_at, if(isnan(price), NULL, price) AS price, code AS station_code, latitude, longitude,
       is_adblue_available, coalesce(s.brand, r.brand) AS brand, icon AS logo_url
FROM price_reports r LEFT JOIN register s ON name = station_name LEFT JOIN hits h ON h.brand = coalesce(s.brand, r.brand)
