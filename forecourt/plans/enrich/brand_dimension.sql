-- Each brand with its path, if an image is stored there after the run.
WITH brands AS (
    SELECT DISTINCT brand, './src/' || brand || '.jpg' AS img_path FROM stations WHERE brand IS NOT NULL
), hits AS (
    SELECT brand, json_array_length(body) > 0 AS has_hit, body ->> '$[0].name' AS hit_name, body ->> '$[0].icon' AS icon
    FROM (SELECT brand, CASE WHEN json_valid(body) THEN body END AS body FROM logo_searches WHERE status < 400)
), images AS (
    SELECT url AS icon, content FROM logo_images WHERE status < 400 AND octet_length(content) > 0
)
SELECT brand, CASE WHEN octet_length(coalesce(s.content, i.content)) > 0 THEN img_path END AS img_path
FROM brands LEFT JOIN stored_logos s USING (img_path) LEFT JOIN hits USING (brand) LEFT JOIN images i USING (icon)
