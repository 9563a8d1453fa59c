-- Peak FDI, latest FDI and the fall between them.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, fdi_inflows_usd AS value FROM p WHERE fdi_inflows_usd IS NOT NULL AND fdi_inflows_usd <> 0
), a AS (
  SELECT country_code, max(value) AS peak_value, arg_min(year, (-value, year)) AS peak_year,
         max(year) AS latest_year, arg_max(value, year) AS latest_value FROM v GROUP BY country_code)
SELECT *, peak_value - latest_value AS fall,
  CASE WHEN peak_value > 0 THEN (peak_value - latest_value) / peak_value * 100 END AS fall_pct FROM a
