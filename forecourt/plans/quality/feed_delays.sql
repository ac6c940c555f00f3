-- The seconds from a price taking effect to its report arriving, per month of arrival.
WITH reports AS (
    SELECT DISTINCT report_id, date_trunc('month', received_at)::DATE AS month_start,
           (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay
    FROM price_reports WHERE updated_at IS NOT NULL
)
SELECT month_start, count(*) AS report_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 24 * 3600) AS late_count,
       median(delay) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds
FROM reports GROUP BY month_start
