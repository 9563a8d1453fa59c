-- First ten wide-panel rows in key order, seven columns.
WITH ind AS (
  SELECT indicator_code, column_name FROM indicators WHERE wide_position IS NOT NULL
), u AS (
  SELECT upper(trim(o.country_code)) AS code, o.year, o.value, o.fetched_at, o.obs_id, ind.column_name
  FROM observations o JOIN ind ON o.indicator_code = ind.indicator_code
  WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
    AND o.value IS NOT NULL AND NOT isnan(o.value)
), f AS (
  SELECT code, year, column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY code, year, column_name ORDER BY fetched_at, obs_id) AS rn
    FROM u) WHERE rn = 1
), w AS (
  SELECT f.code AS country_code, e.name AS country_name, f.year,
    coalesce(max(value) FILTER (WHERE column_name = 'gdp_usd'), 0.0) AS gdp_usd,
    coalesce(max(value) FILTER (WHERE column_name = 'gdp_growth_pct'), 0.0) AS gdp_growth_pct,
    coalesce(max(value) FILTER (WHERE column_name = 'population'), 0.0) AS population,
    coalesce(max(value) FILTER (WHERE column_name = 'inflation_pct'), 0.0) AS inflation_pct
  FROM f LEFT JOIN economies e ON e.code = f.code
  GROUP BY f.code, e.name, f.year
)
SELECT * FROM w ORDER BY country_code COLLATE "C", country_name COLLATE "C" NULLS FIRST, year LIMIT 10
