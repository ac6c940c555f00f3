-- The first twenty reports of each brand and fuel by the hash of their id.
SELECT report_id, brand, fuel_code, station_name, count(*) OVER stratum / least(20, count(*) OVER stratum) AS weight
FROM (SELECT DISTINCT * FROM price_reports WHERE brand IS NOT NULL AND fuel_code IS NOT NULL)
WINDOW stratum AS (PARTITION BY brand, fuel_code)
QUALIFY row_number() OVER (PARTITION BY brand, fuel_code ORDER BY sha256(report_id::VARCHAR)) <= 20
