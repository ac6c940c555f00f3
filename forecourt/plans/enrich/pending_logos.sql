-- The brands without a stored image.
SELECT brand, './src/' || brand || '.jpg' AS img_path, 'https://logos.example/search/' || url_encode(brand) AS search_url,
       count(report_id) AS report_count
FROM (SELECT brand, report_id FROM price_reports UNION ALL SELECT brand, NULL FROM stations)
WHERE brand IS NOT NULL AND './src/' || brand || '.jpg' NOT IN (SELECT img_path FROM stored_logos)
GROUP BY brand
