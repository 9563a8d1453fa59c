-- Wide panel as known at 2025-09-15 UTC: rows loaded by then, empty cells NULL.
WITH ind AS (
  SELECT indicator_code, column_name FROM indicators WHERE wide_position IS NOT NULL
), u AS (
  SELECT upper(trim(o.country_code)) AS code, o.year, o.value, o.fetched_at, o.obs_id, ind.column_name
  FROM observations o JOIN ind ON o.indicator_code = ind.indicator_code
  WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
    AND o.value IS NOT NULL AND NOT isnan(o.value)
    AND o.loaded_at <= TIMESTAMPTZ '2025-09-15 00:00:00+00'
), f AS (
  SELECT code, year, column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY code, year, column_name ORDER BY fetched_at, obs_id) AS rn
    FROM u) WHERE rn = 1
)
SELECT f.code AS country_code, e.name AS country_name, f.year,
  max(value) FILTER (WHERE column_name = 'gdp_usd') AS gdp_usd,
  max(value) FILTER (WHERE column_name = 'gdp_per_capita') AS gdp_per_capita,
  max(value) FILTER (WHERE column_name = 'gdp_growth_pct') AS gdp_growth_pct,
  max(value) FILTER (WHERE column_name = 'population') AS population,
  max(value) FILTER (WHERE column_name = 'population_growth_pct') AS population_growth_pct,
  max(value) FILTER (WHERE column_name = 'life_expectancy') AS life_expectancy,
  max(value) FILTER (WHERE column_name = 'inflation_pct') AS inflation_pct,
  max(value) FILTER (WHERE column_name = 'unemployment_pct') AS unemployment_pct,
  max(value) FILTER (WHERE column_name = 'exports_usd') AS exports_usd,
  max(value) FILTER (WHERE column_name = 'imports_usd') AS imports_usd,
  max(value) FILTER (WHERE column_name = 'trade_pct_gdp') AS trade_pct_gdp,
  max(value) FILTER (WHERE column_name = 'debt_pct_gdp') AS debt_pct_gdp,
  max(value) FILTER (WHERE column_name = 'govt_expenditure_pct_gdp') AS govt_expenditure_pct_gdp,
  max(value) FILTER (WHERE column_name = 'fdi_inflows_usd') AS fdi_inflows_usd,
  max(value) FILTER (WHERE column_name = 'co2_per_capita') AS co2_per_capita,
  max(value) FILTER (WHERE column_name = 'literacy_rate') AS literacy_rate,
  max(value) FILTER (WHERE column_name = 'internet_users_pct') AS internet_users_pct,
  max(value) FILTER (WHERE column_name = 'health_expenditure_pct_gdp') AS health_expenditure_pct_gdp
FROM f LEFT JOIN economies e ON e.code = f.code
GROUP BY f.code, e.name, f.year
