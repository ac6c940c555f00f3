-- The station's point if it has a latitude, else the geocoder's.
WITH register AS (
    SELECT code, name, brand, address, is_adblue_available,
           if(isnan(location.latitude), NULL, location.latitude) AS latitude,
           if(isnan(location.longitude), NULL, location.longitude) AS longitude
    FROM stations
), latest_lookups AS (
    SELECT address, CASE WHEN json_valid(body) THEN body END AS hits FROM geocode_responses WHERE status < 400
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) = 1
), points AS (
    SELECT address, TRY_CAST(hits ->> '$[0].lat' AS DOUBLE) AS lat, TRY_CAST(hits ->> '$[0].lon' AS DOUBLE) AS lon
    FROM latest_lookups WHERE isfinite(lat) AND isfinite(lon)
)
SELECT report_id, code AS station_code, r.address, coalesce(s.latitude, lat) AS latitude,
       CASE WHEN s.latitude IS NULL AND lat IS NOT NULL THEN lon ELSE s.longitude END AS longitude,
       CASE WHEN s.latitude IS NOT NULL THEN 'station' WHEN lat IS NOT NULL THEN 'geocoder' ELSE 'none' END AS origin
FROM price_reports r LEFT JOIN register s ON name = station_name LEFT JOIN points p ON p.address = r.address
