-- Prices weighted by the part of each month in which they were in force.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), posted AS (
    SELECT station_name, fuel_code, updated_at, arg_max(price, report_id) AS price FROM usable GROUP BY ALL
), periods AS (
    SELECT *, least(lead(updated_at) OVER (PARTITION BY station_name, fuel_code ORDER BY updated_at),
                    updated_at + INTERVAL 720 HOUR) AS ends_at
    FROM posted
), months AS (
    SELECT *, unnest(range(date_trunc('month', updated_at)::TIMESTAMP, ends_at, INTERVAL 1 MONTH)) AS month FROM periods
), pieces AS (
    SELECT *, (epoch_us(least(ends_at, month + INTERVAL 1 MONTH)) - epoch_us(greatest(updated_at, month))) / 3.6e9 AS hours
    FROM months
)
SELECT station_name, fuel_code, month::DATE AS month_start, sum(hours) AS covered_hours,
       sum(hours * price) / sum(hours) AS mean_price
FROM pieces GROUP BY ALL
