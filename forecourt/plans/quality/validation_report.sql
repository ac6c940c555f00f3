-- The number of rows that fail each rule.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
), report_rules AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (station_name IS NULL OR address IS NULL OR fuel_code IS NULL OR updated_at IS NULL
                            OR price IS NULL OR isnan(price)) AS report_incomplete,
           count(*) - count(DISTINCT report_id) AS report_repeated,
           count(*) FILTER (NOT isnan(price) AND price NOT BETWEEN 50 AND 400) AS price_range,
           count(*) FILTER (NOT regexp_full_match(postcode, '[0-9]{4}')) AS postcode_form,
           count(*) FILTER (updated_at > received_at) AS future_time,
           count(station_name) FILTER (name IS NULL) AS unknown_station
    FROM price_reports LEFT JOIN (SELECT DISTINCT name FROM stations) ON name = station_name
), station_rules AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (name IS NULL OR brand IS NULL OR address IS NULL) AS station_incomplete,
           count(name) FILTER (namesakes > 1) AS name_shared,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS location_missing,
           count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL
                            AND NOT (latitude BETWEEN -45 AND -10 AND longitude BETWEEN 110 AND 155)) AS location_range
    FROM (SELECT *, count(*) OVER (PARTITION BY name) AS namesakes FROM register)
)
SELECT rule_name, rows_checked, rows_failed, rows_failed = 0 AS passed
FROM (
    UNPIVOT (FROM report_rules UNION ALL BY NAME FROM station_rules)
    ON COLUMNS(* EXCLUDE rows_checked) INTO NAME rule_name VALUE rows_failed
)
