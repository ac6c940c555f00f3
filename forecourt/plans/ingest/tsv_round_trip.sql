-- The feed itself, with null for empty text and NaN.
SELECT report_id, nullif(station_name, '') AS station_name, nullif(address, '') AS address, nullif(suburb, '') AS suburb,
       nullif(postcode, '') AS postcode, nullif(brand, '') AS brand, nullif(fuel_code, '') AS fuel_code, updated_at,
       if(isnan(price), NULL, price) AS price, received_at
FROM price_reports
