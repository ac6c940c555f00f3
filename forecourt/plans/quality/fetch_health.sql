-- Fetches by outcome, and requests without any success, per log.
WITH fetches AS (
    SELECT 'index_pages' AS log, url AS request, status FROM index_pages
    UNION ALL SELECT 'price_files', url, status FROM price_files
    UNION ALL SELECT 'station_responses', area, status FROM station_responses
    UNION ALL SELECT 'geocode_responses', address, status FROM geocode_responses
    UNION ALL SELECT 'logo_searches', brand, status FROM logo_searches
    UNION ALL SELECT 'logo_images', url, status FROM logo_images
)
SELECT log, count(DISTINCT request) AS request_count,
       count(DISTINCT request) - count(DISTINCT request) FILTER (status < 400) AS never_succeeded,
       count(*) FILTER (status < 400) AS succeeded, count(*) FILTER (status IS NULL) AS unanswered,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 400 AND 499 AND status != 429) AS refused,
       count(*) FILTER (status >= 500) AS server_errors
FROM fetches GROUP BY log
