-- Economies with at least 1% of the distinct landed observations (exact counts).
WITH d AS (SELECT DISTINCT obs_id, coalesce(upper(trim(country_code)), '') AS country_code FROM observations),
c AS (SELECT country_code, count(*) AS rows FROM d GROUP BY country_code)
SELECT * FROM c WHERE rows >= 0.01 * (SELECT count(*) FROM d)
