-- The latest price of the four weeks up to each Monday.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), boards AS (
    SELECT *, date_trunc('week', updated_at)::DATE + unnest([0, 7, 14, 21, 28]) AS board_date
    FROM usable WHERE fuel_code IN ('U91', 'E10', 'P95', 'P98', 'DL')
)
SELECT station_name, board_date,
       last(price ORDER BY updated_at, report_id) FILTER (fuel_code = 'U91') AS u91,
       last(price ORDER BY updated_at, report_id) FILTER (fuel_code = 'E10') AS e10,
       last(price ORDER BY updated_at, report_id) FILTER (fuel_code = 'P95') AS p95,
       last(price ORDER BY updated_at, report_id) FILTER (fuel_code = 'P98') AS p98,
       last(price ORDER BY updated_at, report_id) FILTER (fuel_code = 'DL') AS dl
FROM boards WHERE updated_at <= board_date AND updated_at > board_date - 28
GROUP BY ALL
