-- Each brand's price over the mean of its rivals', averaged over markets.
WITH usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), brands AS (
    SELECT postcode, fuel_code, date_trunc('week', updated_at) AS week, brand, avg(price) AS price FROM usable GROUP BY ALL
), ratios AS (
    SELECT own.brand, fuel_code, own.price / avg(rival.price) AS ratio
    FROM brands own JOIN brands rival USING (postcode, fuel_code, week)
    WHERE own.brand != rival.brand
    GROUP BY postcode, fuel_code, week, own.brand, own.price
)
SELECT brand, fuel_code, count(*) AS market_count, 100 * avg(ratio) AS price_index FROM ratios GROUP BY ALL
