-- Daily figures per fuel.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
)
SELECT fuel_code, updated_at::DATE AS price_date, count(*) AS report_count, count(DISTINCT station_name) AS station_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price,
       sum(sum(price)) OVER past_week / sum(count(*)) OVER past_week AS mean_7d
FROM usable GROUP BY fuel_code, price_date
WINDOW past_week AS (PARTITION BY fuel_code ORDER BY price_date RANGE INTERVAL 6 DAY PRECEDING)
