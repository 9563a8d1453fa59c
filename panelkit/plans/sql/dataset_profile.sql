-- Profile of the published panel.
WITH p AS (SELECT DISTINCT * FROM panel_published), l AS (
  SELECT * FROM (UNPIVOT p ON gdp_usd, gdp_per_capita, gdp_growth_pct, population, population_growth_pct,
    life_expectancy, inflation_pct, unemployment_pct, exports_usd, imports_usd, trade_pct_gdp, debt_pct_gdp,
    govt_expenditure_pct_gdp, fdi_inflows_usd, co2_per_capita, literacy_rate, internet_users_pct,
    health_expenditure_pct_gdp INTO NAME measure VALUE value)
  WHERE value IS NOT NULL AND (value <> 0 OR measure IN ('gdp_growth_pct', 'population_growth_pct', 'inflation_pct'))
)
SELECT (SELECT count(DISTINCT country_code) FROM p) AS entities,
       (SELECT count(*) FROM p) AS records,
       (SELECT CAST(count(DISTINCT measure) AS INTEGER) FROM l) AS populated_indicators,
       (SELECT count(*) FROM l) AS cells,
       (SELECT min(year) FROM p) AS first_year,
       (SELECT max(year) FROM p) AS last_year
