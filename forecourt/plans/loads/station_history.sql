-- A version for each record that differs from the one before.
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
), states AS (
    SELECT code, fetched_at, struct_pack(name, brand, address, latitude, longitude, is_adblue_available) AS state
    FROM records WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at ORDER BY response_id DESC, record_pos DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code ORDER BY fetched_at)
)
SELECT code, row_number() OVER by_time::INT AS version_no, state.*, fetched_at AS valid_from,
       lead(fetched_at) OVER by_time AS valid_to
FROM changes WINDOW by_time AS (PARTITION BY code ORDER BY fetched_at)
