-- The best tier of stations for each reported name and address.
WITH pairs AS (
    SELECT DISTINCT station_name, address,
           lower(nullif(trim(regexp_replace(station_name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS name_key,
           lower(nullif(trim(regexp_replace(address, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS address_key
    FROM price_reports WHERE station_name IS NOT NULL AND address IS NOT NULL
), register AS (
    SELECT code,
           lower(nullif(trim(regexp_replace(name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS name_key,
           lower(nullif(trim(regexp_replace(address, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS address_key
    FROM stations
), tiers AS (
    SELECT station_name, address, count(code) AS candidate_count, min(code) AS station_code,
           CASE WHEN p.name_key = s.name_key AND p.address_key = s.address_key THEN 1
                WHEN p.name_key = s.name_key THEN 2 WHEN code IS NOT NULL THEN 3 ELSE 4 END AS tier
    FROM pairs p LEFT JOIN register s ON p.name_key = s.name_key OR p.address_key = s.address_key
    GROUP BY ALL
)
SELECT station_name, address, ['both', 'name', 'address', 'none'][tier] AS matched_by, candidate_count, station_code
FROM tiers QUALIFY tier = min(tier) OVER (PARTITION BY station_name, address)
