-- Runs of equal prices, found as the difference of two row numbers.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_name, fuel_code ORDER BY updated_at, report_id) AS turn,
           row_number() OVER (PARTITION BY station_name, fuel_code, price ORDER BY updated_at, report_id) AS turn_at_price
    FROM usable
), spells AS (
    SELECT station_name, fuel_code, price, min(turn) AS first_turn, min(updated_at) AS valid_from, count(*) AS report_count
    FROM numbered GROUP BY station_name, fuel_code, price, turn - turn_at_price
)
SELECT station_name, fuel_code, row_number() OVER series AS spell_no, price, valid_from,
       lead(valid_from) OVER series AS valid_to, report_count, price - lag(price) OVER series AS change_cents
FROM spells WINDOW series AS (PARTITION BY station_name, fuel_code ORDER BY first_turn)
