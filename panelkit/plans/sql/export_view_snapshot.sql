-- Reporting view snapshot read back: rows of the view, in name and year order.
WITH p AS (SELECT DISTINCT * FROM panel_published)
SELECT country_name, year,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_usd') IS NULL THEN coalesce(gdp_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_usd'), 1) ELSE round(coalesce(gdp_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_usd'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_usd')) END AS gdp_usd,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_per_capita') IS NULL THEN coalesce(gdp_per_capita, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_per_capita'), 1) ELSE round(coalesce(gdp_per_capita, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_per_capita'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_per_capita')) END AS gdp_per_capita,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_growth_pct') IS NULL THEN coalesce(gdp_growth_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_growth_pct'), 1) ELSE round(coalesce(gdp_growth_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'gdp_growth_pct'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'gdp_growth_pct')) END AS gdp_growth_pct,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'population') IS NULL THEN coalesce(population, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'population'), 1) ELSE round(coalesce(population, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'population'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'population')) END AS population,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'life_expectancy') IS NULL THEN coalesce(life_expectancy, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'life_expectancy'), 1) ELSE round(coalesce(life_expectancy, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'life_expectancy'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'life_expectancy')) END AS life_expectancy,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'inflation_pct') IS NULL THEN coalesce(inflation_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'inflation_pct'), 1) ELSE round(coalesce(inflation_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'inflation_pct'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'inflation_pct')) END AS inflation_pct,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'unemployment_pct') IS NULL THEN coalesce(unemployment_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'unemployment_pct'), 1) ELSE round(coalesce(unemployment_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'unemployment_pct'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'unemployment_pct')) END AS unemployment_pct,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'exports_usd') IS NULL THEN coalesce(exports_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'exports_usd'), 1) ELSE round(coalesce(exports_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'exports_usd'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'exports_usd')) END AS exports_usd,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'imports_usd') IS NULL THEN coalesce(imports_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'imports_usd'), 1) ELSE round(coalesce(imports_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'imports_usd'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'imports_usd')) END AS imports_usd,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'trade_pct_gdp') IS NULL THEN coalesce(trade_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'trade_pct_gdp'), 1) ELSE round(coalesce(trade_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'trade_pct_gdp'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'trade_pct_gdp')) END AS trade_pct_gdp,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'fdi_inflows_usd') IS NULL THEN coalesce(fdi_inflows_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'fdi_inflows_usd'), 1) ELSE round(coalesce(fdi_inflows_usd, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'fdi_inflows_usd'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'fdi_inflows_usd')) END AS fdi_inflows_usd,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'debt_pct_gdp') IS NULL THEN coalesce(debt_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'debt_pct_gdp'), 1) ELSE round(coalesce(debt_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'debt_pct_gdp'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'debt_pct_gdp')) END AS debt_pct_gdp,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'internet_users_pct') IS NULL THEN coalesce(internet_users_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'internet_users_pct'), 1) ELSE round(coalesce(internet_users_pct, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'internet_users_pct'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'internet_users_pct')) END AS internet_users_pct,
  CASE WHEN (SELECT view_decimals FROM indicators WHERE column_name = 'health_expenditure_pct_gdp') IS NULL THEN coalesce(health_expenditure_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'health_expenditure_pct_gdp'), 1) ELSE round(coalesce(health_expenditure_pct_gdp, 0) / coalesce((SELECT view_divisor FROM indicators WHERE column_name = 'health_expenditure_pct_gdp'), 1), (SELECT view_decimals FROM indicators WHERE column_name = 'health_expenditure_pct_gdp')) END AS health_expenditure_pct_gdp
FROM p
