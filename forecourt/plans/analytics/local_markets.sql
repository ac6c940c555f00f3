-- Everything that can be reached in steps of up to 1 km.
WITH RECURSIVE located AS (
    SELECT code, name, brand, is_adblue_available, location.latitude AS latitude, location.longitude AS longitude
    FROM stations
    WHERE location.latitude BETWEEN -45 AND -10 AND location.longitude BETWEEN 110 AND 155
), steps AS (
    SELECT a.code, b.code AS neighbour,
           2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM located a JOIN located b ON abs(a.latitude - b.latitude) < 0.01 WHERE distance_km <= 1
), reach(code, reached) AS (
    SELECT code, code FROM located
    UNION
    SELECT reach.code, neighbour FROM reach JOIN steps ON steps.code = reached
)
SELECT code, market_code, count(*) OVER market AS station_count, count(DISTINCT brand) OVER market AS brand_count
FROM (SELECT code, min(reached) AS market_code FROM reach GROUP BY code) JOIN located USING (code)
WINDOW market AS (PARTITION BY market_code)
