-- Runs of on-time reports with no more than 30 minutes between them.
WITH moments AS (
    SELECT station_name, updated_at, count(*) AS n,
           updated_at > lag(updated_at) OVER (PARTITION BY station_name ORDER BY updated_at) + INTERVAL 30 MINUTE AS opens
    FROM price_reports
    WHERE station_name IS NOT NULL AND received_at BETWEEN updated_at AND updated_at + INTERVAL 24 HOUR
    GROUP BY station_name, updated_at
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_name ORDER BY updated_at) AS session_no FROM moments
)
SELECT station_name, min(updated_at) AS first_at, max(updated_at) AS last_at, sum(n)::BIGINT AS row_count
FROM numbered GROUP BY station_name, session_no
