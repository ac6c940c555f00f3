-- Days whose median tops the two weeks on either side.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), levels AS (
    SELECT postcode, fuel_code, updated_at::DATE AS peak_date, round(median(price)::DECIMAL(18, 9), 2)::DOUBLE AS peak_price
    FROM usable WHERE postcode IS NOT NULL GROUP BY ALL
), peaks AS (
    SELECT a.* FROM levels a JOIN levels b USING (postcode, fuel_code)
    WHERE abs(a.peak_date - b.peak_date) <= 14
    GROUP BY a.postcode, a.fuel_code, a.peak_date, a.peak_price
    HAVING a.peak_price > max(b.peak_price) FILTER (b.peak_date < a.peak_date)
       AND a.peak_price >= max(b.peak_price) FILTER (b.peak_date > a.peak_date)
)
SELECT *, (peak_date - lag(peak_date) OVER (PARTITION BY postcode, fuel_code ORDER BY peak_date))::INT AS cycle_days
FROM peaks
