-- Each posting against the station's U91 price of the week before, averaged per station and then per brand.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), base AS (
    SELECT station_name, updated_at, arg_max(price, report_id) AS price FROM usable WHERE fuel_code = 'U91' GROUP BY ALL
), stations AS (
    SELECT brand, fuel_code, r.station_name, avg(r.price - b.price) AS premium
    FROM usable r ASOF JOIN base b ON b.station_name = r.station_name AND r.updated_at >= b.updated_at
    WHERE fuel_code != 'U91' AND brand IS NOT NULL AND epoch_us(r.updated_at) - epoch_us(b.updated_at) <= 168 * 3.6e9
    GROUP BY brand, fuel_code, r.station_name
)
SELECT brand, fuel_code, count(*) AS station_count, avg(premium) AS premium_cents FROM stations GROUP BY ALL
