-- Published panel once per row; zeros in debt and health columns turned into NULL.
SELECT DISTINCT country_code, country_name, year, gdp_usd, gdp_per_capita, gdp_growth_pct, population,
  population_growth_pct, life_expectancy, inflation_pct, unemployment_pct, exports_usd, imports_usd,
  trade_pct_gdp, CASE WHEN debt_pct_gdp = 0 THEN NULL ELSE debt_pct_gdp END AS debt_pct_gdp,
  govt_expenditure_pct_gdp, fdi_inflows_usd, co2_per_capita, literacy_rate, internet_users_pct,
  CASE WHEN health_expenditure_pct_gdp = 0 THEN NULL ELSE health_expenditure_pct_gdp END AS health_expenditure_pct_gdp,
  load_date
FROM panel_published
