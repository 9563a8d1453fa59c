-- Every known value of the published panel with its economy's country, region, bloc and income group.
WITH RECURSIVE up(code, here, path) AS (
  SELECT code, code, [code] FROM economies
  UNION ALL
  SELECT u.code, e.parent_code, list_append(u.path, e.parent_code)
  FROM up u JOIN economies e ON e.code = u.here
  WHERE e.kind <> 'country' AND e.parent_code IS NOT NULL AND NOT list_contains(u.path, e.parent_code)
), home AS (
  SELECT u.code, e.code AS home_country, e.parent_code AS region, e.bloc, e.income_group
  FROM up u JOIN economies e ON e.code = u.here WHERE e.kind = 'country'
), v AS (
  UNPIVOT (SELECT DISTINCT * FROM panel_published) ON gdp_usd, gdp_per_capita, gdp_growth_pct, population,
    population_growth_pct, life_expectancy, inflation_pct, unemployment_pct,
    exports_usd, imports_usd, trade_pct_gdp, debt_pct_gdp,
    govt_expenditure_pct_gdp, fdi_inflows_usd, co2_per_capita, literacy_rate,
    internet_users_pct, health_expenditure_pct_gdp
  INTO NAME measure VALUE value
)
SELECT country_code, year, measure, value, home_country, region, bloc, income_group
FROM v LEFT JOIN home ON home.code = country_code
WHERE isfinite(value) AND (value <> 0 OR measure IN ('gdp_growth_pct', 'population_growth_pct', 'inflation_pct'))
