-- First and last GDP value per economy.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0
), a AS (
  SELECT country_code, min(year) AS first_year, arg_min(value, year) AS first_value,
         max(year) AS last_year, arg_max(value, year) AS last_value FROM v GROUP BY country_code)
SELECT *, last_value - first_value AS abs_change,
  CASE WHEN first_value > 0 THEN (last_value / first_value - 1) * 100 END AS pct_change FROM a
