-- The tidied, usable report with the highest id for each station, address, fuel and time.
WITH tidied AS (
    SELECT report_id,
           nullif(trim(regexp_replace(station_name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS station_name,
           nullif(trim(regexp_replace(address, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS address,
           upper(nullif(trim(regexp_replace(suburb, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS suburb,
           nullif(trim(regexp_replace(postcode, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS postcode,
           nullif(trim(regexp_replace(brand, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS brand,
           upper(nullif(trim(regexp_replace(fuel_code, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS fuel_code,
           updated_at, price
    FROM price_reports
)
SELECT * FROM tidied
WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
QUALIFY row_number() OVER (PARTITION BY station_name, address, fuel_code, updated_at ORDER BY report_id DESC) = 1
