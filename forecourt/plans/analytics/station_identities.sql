-- Every name that can be reached through shared addresses.
WITH RECURSIVE pairs AS (
    SELECT station_name, address, count(DISTINCT report_id) AS reports
    FROM price_reports WHERE station_name IS NOT NULL AND address IS NOT NULL GROUP BY station_name, address
), reach(station_name, reached) AS (
    SELECT station_name, station_name FROM pairs
    UNION
    SELECT reach.station_name, b.station_name
    FROM reach JOIN pairs a ON a.station_name = reached JOIN pairs b ON b.address = a.address
)
SELECT station_name, address, identity_name, count(*) OVER site AS pair_count, sum(reports) OVER site::BIGINT AS report_count
FROM pairs JOIN (SELECT station_name, min(reached) AS identity_name FROM reach GROUP BY station_name) USING (station_name)
WINDOW site AS (PARTITION BY identity_name)
