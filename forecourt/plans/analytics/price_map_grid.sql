-- Reports placed by station or address and averaged per cell.
WITH usable AS (
    SELECT DISTINCT * FROM price_reports
    WHERE station_name IS NOT NULL AND fuel_code IS NOT NULL AND updated_at IS NOT NULL AND price BETWEEN 50 AND 400
), located AS (
    SELECT code, name, brand, is_adblue_available, location.latitude AS latitude, location.longitude AS longitude
    FROM stations
    WHERE location.latitude BETWEEN -45 AND -10 AND location.longitude BETWEEN 110 AND 155
), latest_lookups AS (
    SELECT address, CASE WHEN json_valid(body) THEN body END AS hits FROM geocode_responses WHERE status < 400
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) = 1
), points AS (
    SELECT address, TRY_CAST(hits ->> '$[0].lat' AS DOUBLE) AS lat, TRY_CAST(hits ->> '$[0].lon' AS DOUBLE) AS lon
    FROM latest_lookups WHERE isfinite(lat) AND isfinite(lon)
), named AS (
    SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY name ORDER BY code) = 1
)
SELECT floor(4 * coalesce(latitude, lat))::INT AS cell_row, floor(4 * coalesce(longitude, lon))::INT AS cell_col,
       fuel_code, date_trunc('month', updated_at)::DATE AS month_start, count(*) AS report_count,
       count(*) FILTER (latitude IS NULL) AS geocoded_count, avg(price) AS mean_price
FROM usable LEFT JOIN named ON name = station_name
LEFT JOIN (FROM points WHERE lat BETWEEN -45 AND -10 AND lon BETWEEN 110 AND 155) USING (address)
WHERE coalesce(latitude, lat) IS NOT NULL
GROUP BY ALL
