-- Postings with more than one row.
SELECT station_name, fuel_code, updated_at, count(*) AS row_count, count(DISTINCT report_id) AS report_count,
       count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN price_count > 1 THEN 'conflict' WHEN report_count > 1 THEN 'resent' ELSE 'redelivered' END AS repeat_kind
FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM price_reports)
WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL
GROUP BY station_name, fuel_code, updated_at HAVING count(*) > 1
