-- Rises and cuts by weekday and hour.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), steps AS (
    SELECT *, lag(price) OVER (PARTITION BY station_name, fuel_code ORDER BY updated_at, report_id) AS previous FROM usable
)
SELECT fuel_code, isodow(updated_at)::INT AS weekday_no, hour(updated_at)::INT AS hour_no, count(*) AS report_count,
       count(*) FILTER (price > previous) AS rise_count, count(*) FILTER (price < previous) AS cut_count,
       avg(price) AS mean_price
FROM steps GROUP BY ALL
