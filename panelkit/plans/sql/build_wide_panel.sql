-- Wide panel: first usable value per cell (earliest fetched_at, then smallest obs_id),
-- 0.0 for empty cells, catalog names.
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
)
SELECT f.code AS country_code, e.name AS country_name, f.year,
  coalesce(max(value) FILTER (WHERE column_name = 'gdp_usd'), 0.0) AS gdp_usd,
  coalesce(max(value) FILTER (WHERE column_name = 'gdp_per_capita'), 0.0) AS gdp_per_capita,
  coalesce(max(value) FILTER (WHERE column_name = 'gdp_growth_pct'), 0.0) AS gdp_growth_pct,
  coalesce(max(value) FILTER (WHERE column_name = 'population'), 0.0) AS population,
  coalesce(max(value) FILTER (WHERE column_name = 'population_growth_pct'), 0.0) AS population_growth_pct,
  coalesce(max(value) FILTER (WHERE column_name = 'life_expectancy'), 0.0) AS life_expectancy,
  coalesce(max(value) FILTER (WHERE column_name = 'inflation_pct'), 0.0) AS inflation_pct,
  coalesce(max(value) FILTER (WHERE column_name = 'unemployment_pct'), 0.0) AS unemployment_pct,
  coalesce(max(value) FILTER (WHERE column_name = 'exports_usd'), 0.0) AS exports_usd,
  coalesce(max(value) FILTER (WHERE column_name = 'imports_usd'), 0.0) AS imports_usd,
  coalesce(max(value) FILTER (WHERE column_name = 'trade_pct_gdp'), 0.0) AS trade_pct_gdp,
  coalesce(max(value) FILTER (WHERE column_name = 'debt_pct_gdp'), 0.0) AS debt_pct_gdp,
  coalesce(max(value) FILTER (WHERE column_name = 'govt_expenditure_pct_gdp'), 0.0) AS govt_expenditure_pct_gdp,
  coalesce(max(value) FILTER (WHERE column_name = 'fdi_inflows_usd'), 0.0) AS fdi_inflows_usd,
  coalesce(max(value) FILTER (WHERE column_name = 'co2_per_capita'), 0.0) AS co2_per_capita,
  coalesce(max(value) FILTER (WHERE column_name = 'literacy_rate'), 0.0) AS literacy_rate,
  coalesce(max(value) FILTER (WHERE column_name = 'internet_users_pct'), 0.0) AS internet_users_pct,
  coalesce(max(value) FILTER (WHERE column_name = 'health_expenditure_pct_gdp'), 0.0) AS health_expenditure_pct_gdp
FROM f LEFT JOIN economies e ON e.code = f.code
GROUP BY f.code, e.name, f.year
