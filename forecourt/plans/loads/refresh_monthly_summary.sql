-- The summary made in one go.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
)
SELECT date_trunc('month', updated_at)::DATE AS month_start, fuel_code, count(*) AS report_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       count(*) FILTER (updated_at < '2025-01-01' AND received_at >= '2025-01-01') AS late_count
FROM usable GROUP BY ALL
