-- Latest value of every measure per economy.
WITH p AS (SELECT DISTINCT * FROM panel_published), l AS (
  SELECT * FROM (UNPIVOT p ON gdp_usd, gdp_per_capita, gdp_growth_pct, population, population_growth_pct,
    life_expectancy, inflation_pct, unemployment_pct, exports_usd, imports_usd, trade_pct_gdp, debt_pct_gdp,
    govt_expenditure_pct_gdp, fdi_inflows_usd, co2_per_capita, literacy_rate, internet_users_pct,
    health_expenditure_pct_gdp INTO NAME measure VALUE value)
  WHERE value IS NOT NULL AND (value <> 0 OR measure IN ('gdp_growth_pct', 'population_growth_pct', 'inflation_pct')))
SELECT country_code, measure, max(year) AS year, arg_max(value, year) AS value FROM l GROUP BY country_code, measure
