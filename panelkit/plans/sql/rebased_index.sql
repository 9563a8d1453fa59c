-- GDP indexed to 2010 = 100.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0
), b AS (SELECT country_code, value AS base FROM v WHERE year = 2010 AND value > 0)
SELECT v.country_code, v.year, v.value, v.value / b.base * 100 AS "index" FROM v JOIN b USING (country_code)
