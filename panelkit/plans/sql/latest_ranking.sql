-- Economies by latest unemployment up to 2024, lowest first.
WITH p AS (SELECT DISTINCT * FROM panel_published), a AS (
  SELECT country_code, max(year) AS year, arg_max(unemployment_pct, year) AS value
  FROM p WHERE unemployment_pct IS NOT NULL AND unemployment_pct <> 0 AND year <= 2024
  GROUP BY country_code)
SELECT *, CAST(rank() OVER (ORDER BY value ASC) AS INTEGER) AS rank FROM a
