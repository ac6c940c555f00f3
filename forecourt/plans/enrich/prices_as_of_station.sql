-- Each report with the newest record of its name that had been fetched by its time.
WITH answers AS (
    SELECT response_id, area, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM station_responses WHERE status < 400
), elements AS (
    SELECT response_id, area, fetched_at, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS record_pos
    FROM (SELECT *, json_extract(body, '$.stations[*]') AS items FROM answers)
), records AS (
    SELECT *, item ->> 'code' AS code, item ->> 'name' AS name, item ->> 'brand' AS brand, item ->> 'address' AS address,
           TRY_CAST(item ->> '$.location.latitude' AS DOUBLE) AS latitude,
           TRY_CAST(item ->> '$.location.longitude' AS DOUBLE) AS longitude,
           TRY_CAST(item ->> 'isAdBlueAvailable' AS BOOLEAN) AS is_adblue_available
    FROM elements
)
SELECT report_id, station_name, updated_at, fetched_at AS known_at, code AS station_code, s.brand, latitude, longitude,
       is_adblue_available
FROM price_reports LEFT JOIN records s ON name = station_name AND fetched_at <= updated_at
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY fetched_at DESC, response_id DESC, record_pos DESC) = 1
