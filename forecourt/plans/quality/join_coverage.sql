-- Reports and stations per name.
WITH reported AS (
    SELECT station_name, count(*) AS reports FROM price_reports WHERE station_name IS NOT NULL GROUP BY ALL
), registered AS (
    SELECT name AS station_name, count(*) AS stations, count(*) FILTER (NOT isnan(location.latitude)) AS located
    FROM stations WHERE name IS NOT NULL GROUP BY ALL
)
SELECT station_name, coalesce(reports, 0) AS report_rows, coalesce(stations, 0) AS station_count,
       coalesce(located, 0) AS located_count, report_rows * greatest(station_count, 1) AS joined_rows,
       CASE WHEN reports IS NULL THEN 'silent' WHEN stations IS NULL THEN 'unregistered'
            WHEN stations > 1 THEN 'ambiguous' ELSE 'matched' END AS verdict
FROM reported FULL JOIN registered USING (station_name)
