-- Least-squares life-expectancy trend per economy, 2000-2024.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, CAST(year AS DOUBLE) AS x, life_expectancy AS y FROM p
  WHERE life_expectancy IS NOT NULL AND life_expectancy <> 0 AND year BETWEEN 2000 AND 2024)
SELECT country_code, CAST(count(*) AS INTEGER) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN min(y) = max(y) THEN NULL ELSE regr_r2(y, x) END AS r2
FROM v GROUP BY country_code HAVING count(*) >= 3
