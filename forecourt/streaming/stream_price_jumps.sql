-- Reports that differ sharply from the one before, among those that came on time.
WITH on_time AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
      AND received_at BETWEEN updated_at AND updated_at + INTERVAL 24 HOUR
), steps AS (
    SELECT *, lag(price) OVER (PARTITION BY station_name, fuel_code ORDER BY updated_at, report_id) AS previous_price
    FROM on_time
)
SELECT report_id, station_name, fuel_code, updated_at, price, previous_price,
       if(price > previous_price, 'up', 'down') AS direction
FROM steps WHERE abs(price - previous_price) > 15.05
