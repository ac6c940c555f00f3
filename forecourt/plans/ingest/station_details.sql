-- The records of each area's latest successful answer.
WITH answers AS (
    SELECT response_id, area, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM station_responses WHERE status < 400
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY fetched_at DESC, response_id DESC) = 1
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
SELECT area, record_pos, code, name, brand, address, latitude, longitude, is_adblue_available,
       item ->> '$.trading.hours.open' AS opens,
       CASE WHEN json_type(item, '$.amenities') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(item, '$.amenities[*]'), '|'), '') END AS amenities
FROM records
