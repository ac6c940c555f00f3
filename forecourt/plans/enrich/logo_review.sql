-- The first doubt about each brand's logo.
WITH brands AS (
    SELECT brand, count(*) AS station_count FROM stations WHERE brand IS NOT NULL GROUP BY brand
), hits AS (
    SELECT brand, json_array_length(body) > 0 AS has_hit, body ->> '$[0].name' AS hit_name, body ->> '$[0].icon' AS icon
    FROM (SELECT brand, CASE WHEN json_valid(body) THEN body END AS body FROM logo_searches WHERE status < 400)
), images AS (
    SELECT url AS icon, content FROM logo_images WHERE status < 400 AND octet_length(content) > 0
)
SELECT brand, station_count, hit_name,
       CASE WHEN has_hit IS NOT TRUE THEN 'no_hit'
            WHEN content IS NULL THEN 'no_image'
            WHEN hit_name IS NULL OR NOT contains(lower(hit_name), lower(brand)) THEN 'name_mismatch'
            WHEN count(*) OVER (PARTITION BY content) > 1 THEN 'shared_image'
            ELSE 'ok' END AS finding
FROM brands LEFT JOIN hits USING (brand) LEFT JOIN images USING (icon)
