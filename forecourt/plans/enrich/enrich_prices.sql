-- Every report with each station of its name.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
)
SELECT report_id, station_name, r.address, suburb, postcode, r.brand, fuel_code, updated_at,
       if(isnan(price), NULL, price) AS price, latitude, longitude, is_adblue_available
FROM price_reports r LEFT JOIN register ON name = station_name
