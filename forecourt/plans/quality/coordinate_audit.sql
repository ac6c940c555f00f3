-- The first fault of each station's coordinates.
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
), measured AS (
    SELECT code, latitude, longitude,
           2 * 6371 * asin(sqrt(pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2))) AS km
    FROM register LEFT JOIN points USING (address)
)
SELECT code,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN longitude BETWEEN -45 AND -10 AND latitude BETWEEN 110 AND 155 THEN 'swapped'
            WHEN NOT (latitude BETWEEN -45 AND -10 AND longitude BETWEEN 110 AND 155) THEN 'outside'
            WHEN km IS NULL THEN 'unchecked' WHEN km > 1 THEN 'far' ELSE 'ok' END AS verdict,
       CASE WHEN verdict IN ('far', 'ok') THEN km END AS distance_km
FROM measured
