-- Silences of more than 720 hours.
WITH times AS (
    SELECT DISTINCT station_name, updated_at FROM price_reports WHERE station_name IS NOT NULL AND updated_at IS NOT NULL
), silences AS (
    SELECT station_name, updated_at AS gap_start,
           lead(updated_at) OVER (PARTITION BY station_name ORDER BY updated_at) AS next_at
    FROM times
), ended AS (
    SELECT *, coalesce(next_at, (SELECT max(updated_at) FROM price_reports)) AS gap_end FROM silences
)
SELECT station_name, gap_start, gap_end, date_sub('hour', gap_start, gap_end) AS gap_hours, next_at IS NULL AS ongoing
FROM ended WHERE gap_end > gap_start + INTERVAL 720 HOUR
