-- Log-linear GDP trend and two-year projection.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, CAST(year AS DOUBLE) AS x, ln(gdp_usd) AS y FROM p
  WHERE gdp_usd > 0 AND year BETWEEN 2000 AND 2024), a AS (
  SELECT country_code, CAST(count(*) AS INTEGER) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
  FROM v GROUP BY country_code HAVING count(*) >= 3)
SELECT country_code, n, (exp(b) - 1) * 100 AS trend_growth_pct, exp(a + b * 2025) AS forecast_2025,
  exp(a + b * 2026) AS forecast_2026 FROM a
