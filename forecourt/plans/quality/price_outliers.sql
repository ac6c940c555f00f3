-- Prices beyond Tukey's fences for their fuel and month.
WITH reports AS (
    SELECT DISTINCT report_id, fuel_code, date_trunc('month', updated_at)::DATE AS month_start, price
    FROM price_reports WHERE fuel_code IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price)
), quartiles AS (
    SELECT fuel_code, month_start, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM reports GROUP BY ALL
)
SELECT report_id, fuel_code, month_start, price, q1, q3, if(price < q1, 'low', 'high') AS side
FROM reports JOIN quartiles USING (fuel_code, month_start)
WHERE price < q1 - 1.5 * (q3 - q1) - 0.001 OR price > q3 + 1.5 * (q3 - q1) + 0.001
