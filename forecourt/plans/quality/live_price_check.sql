-- Each displayed price beside the feed's latest by then.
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
), usable AS (
    SELECT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), posted AS (
    SELECT station_name, fuel_code, updated_at, arg_max(price, report_id) AS feed_price FROM usable GROUP BY ALL
)
SELECT response_id, price_pos, s.station_name, s.fuel_code, price AS shown_price, feed_price,
       CASE WHEN price IS NULL OR feed_price IS NULL THEN 'unknown'
            WHEN abs(price - feed_price) < 0.05 THEN 'agrees' ELSE 'differs' END AS verdict
FROM shown s ASOF LEFT JOIN posted p
  ON p.station_name = s.station_name AND p.fuel_code = s.fuel_code AND s.fetched_at >= p.updated_at
