-- The register with each code's newest record applied.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
), answers AS (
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
), before AS (
    SELECT code, struct_pack(name, brand, address, latitude, longitude, is_adblue_available) AS old FROM register
), after AS (
    SELECT code, struct_pack(name, brand, address, latitude, longitude, is_adblue_available) AS new
    FROM records WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC, record_pos DESC) = 1
)
SELECT code, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'unseen'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action
FROM before FULL JOIN after USING (code)
