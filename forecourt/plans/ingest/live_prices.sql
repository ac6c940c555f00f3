-- The prices on display in every successful answer, named from the same answer.
WITH answers AS (
    SELECT response_id, area, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM station_responses WHERE status < 400
), elements AS (
    SELECT response_id, area, fetched_at, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS record_pos
    FROM (SELECT *, json_extract(body, '$.stations[*]') AS items FROM answers)
), names AS (
    SELECT response_id, item ->> 'code' AS station_code, item ->> 'name' AS station_name FROM elements
    QUALIFY row_number() OVER (PARTITION BY response_id, station_code ORDER BY record_pos) = 1
), price_elements AS (
    SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS price_pos
    FROM (SELECT *, json_extract(body, '$.prices[*]') AS items FROM answers)
), shown AS (
    SELECT *, item ->> 'fueltype' AS fuel_code, TRY_CAST(item ->> 'price' AS DOUBLE) AS price
    FROM (SELECT *, item ->> 'stationcode' AS station_code FROM price_elements)
    LEFT JOIN names USING (response_id, station_code)
)
SELECT response_id, price_pos, fetched_at, station_code, station_name, fuel_code, price,
       try_strptime(item ->> 'lastupdated', '%d/%m/%Y %H:%M:%S') AS updated_at
FROM shown
