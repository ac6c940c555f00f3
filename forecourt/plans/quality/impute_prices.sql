-- Each report's own price, else its series' latest of the past week, else the day's median.
WITH reports AS (
    SELECT DISTINCT report_id, station_name, fuel_code, updated_at, CASE WHEN price BETWEEN 50 AND 400 THEN price END AS price
    FROM price_reports WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL
), medians AS (
    SELECT fuel_code, updated_at::DATE AS day, median(price) AS median FROM reports GROUP BY ALL
), recent AS (
    SELECT gap.report_id, earlier.price AS previous
    FROM reports gap JOIN reports earlier USING (station_name, fuel_code)
    WHERE gap.price IS NULL AND earlier.price IS NOT NULL
      AND earlier.updated_at BETWEEN gap.updated_at - INTERVAL 168 HOUR AND gap.updated_at
    QUALIFY row_number() OVER (PARTITION BY gap.report_id ORDER BY earlier.updated_at DESC, earlier.report_id DESC) = 1
)
SELECT report_id, station_name, r.fuel_code, updated_at, coalesce(r.price, previous, median) AS price,
       CASE WHEN r.price IS NOT NULL THEN 'reported' WHEN previous IS NOT NULL THEN 'previous'
            WHEN median IS NOT NULL THEN 'median' ELSE 'none' END AS origin
FROM reports r LEFT JOIN recent USING (report_id) JOIN medians m ON m.fuel_code = r.fuel_code AND day = updated_at::DATE
