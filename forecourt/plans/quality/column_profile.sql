-- Value frequencies of every column of the feed.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM price_reports))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        report_id, station_name, address, suburb, postcode, brand, fuel_code, updated_at, price, received_at
    ))
), frequencies AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS missing_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count,
       CASE WHEN column_name NOT IN ('report_id', 'updated_at', 'price', 'received_at')
            THEN max(length(value))::INT END AS max_length
FROM frequencies GROUP BY column_name
