-- The three lowest closing prices per postcode, fuel and month.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), closing AS (
    SELECT postcode, fuel_code, date_trunc('month', updated_at)::DATE AS month_start, station_name,
           last(price ORDER BY updated_at, report_id) AS closing_price
    FROM usable WHERE postcode IS NOT NULL GROUP BY ALL
)
SELECT postcode, fuel_code, month_start,
       row_number() OVER (PARTITION BY postcode, fuel_code, month_start ORDER BY closing_price, station_name)::INT AS price_rank,
       station_name, closing_price
FROM closing QUALIFY price_rank <= 3
