-- Hourly figures of the usable reports that came on time.
WITH on_time AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
      AND received_at BETWEEN updated_at AND updated_at + INTERVAL 24 HOUR
)
SELECT fuel_code, date_trunc('hour', updated_at) AS window_start, count(*) AS report_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM on_time GROUP BY ALL
