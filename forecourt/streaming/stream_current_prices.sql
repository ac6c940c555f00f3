-- The last usable report of each station and fuel.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
)
SELECT station_name, fuel_code, report_id, updated_at, price FROM usable
QUALIFY row_number() OVER (PARTITION BY station_name, fuel_code ORDER BY updated_at DESC, report_id DESC) = 1
