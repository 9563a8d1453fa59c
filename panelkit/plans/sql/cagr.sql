-- Compound annual GDP growth between first and last observed years, 2000-2024.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p
  WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0 AND year BETWEEN 2000 AND 2024
), a AS (
  SELECT country_code, min(year) AS first_year, arg_min(value, year) AS first_value,
         max(year) AS last_year, arg_max(value, year) AS last_value FROM v GROUP BY country_code)
SELECT *, CASE WHEN first_value > 0 AND last_value > 0 AND last_year > first_year
  THEN (pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1) * 100 END AS cagr_pct FROM a
