-- Trailing three-year mean of GDP growth over calendar years.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_growth_pct AS value FROM p WHERE gdp_growth_pct IS NOT NULL)
SELECT a.country_code, a.year, CAST(count(*) AS INTEGER) AS n_values, avg(b.value) AS mean_value
FROM v a JOIN v b ON b.country_code = a.country_code AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY a.country_code, a.year
