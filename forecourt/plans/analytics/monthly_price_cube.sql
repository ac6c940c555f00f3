-- Figures per fuel for every combination of month and brand.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
)
SELECT fuel_code, ['month_brand', 'month', 'brand', 'total'][grouping(month_start, brand) + 1] AS grain, month_start, brand,
       count(*) AS report_count, count(DISTINCT station_name) AS station_count, avg(price) AS mean_price
FROM (SELECT *, date_trunc('month', updated_at)::DATE AS month_start FROM usable)
GROUP BY fuel_code, CUBE (month_start, brand)
