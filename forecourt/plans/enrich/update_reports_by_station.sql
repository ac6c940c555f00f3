-- Reports with the brand and address of the lowest-coded station of their name.
WITH patch AS (
    SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY name ORDER BY code) = 1
)
SELECT report_id, station_name, if(code IS NULL, r.brand, p.brand) AS brand,
       if(code IS NULL, r.address, p.address) AS address, code IS NOT NULL AS patched
FROM price_reports r LEFT JOIN patch p ON name = station_name
