-- Each brand with the icon of its first hit.
WITH hits AS (
    SELECT brand, json_array_length(body) > 0 AS has_hit, body ->> '$[0].name' AS hit_name, body ->> '$[0].icon' AS icon
    FROM (SELECT brand, CASE WHEN json_valid(body) THEN body END AS body FROM logo_searches WHERE status < 400)
)
SELECT DISTINCT brand, icon AS img_path FROM stations LEFT JOIN hits USING (brand) WHERE brand IS NOT NULL
