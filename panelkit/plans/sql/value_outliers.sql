-- Values more than five robust deviations from their measure-year median.
WITH p AS (SELECT DISTINCT * FROM panel_published), l AS (
  SELECT * FROM (UNPIVOT p ON gdp_usd, gdp_per_capita, gdp_growth_pct, population, population_growth_pct,
    life_expectancy, inflation_pct, unemployment_pct, exports_usd, imports_usd, trade_pct_gdp, debt_pct_gdp,
    govt_expenditure_pct_gdp, fdi_inflows_usd, co2_per_capita, literacy_rate, internet_users_pct,
    health_expenditure_pct_gdp INTO NAME measure VALUE value)
  WHERE value IS NOT NULL AND (value <> 0 OR measure IN ('gdp_growth_pct', 'population_growth_pct', 'inflation_pct'))
), m AS (SELECT measure, year, median(value) AS median FROM l GROUP BY measure, year),
d AS (SELECT l.*, m.median, abs(l.value - m.median) AS dev FROM l JOIN m USING (measure, year)),
md AS (SELECT measure, year, median(dev) AS mad FROM d GROUP BY measure, year),
s AS (SELECT d.*, md.mad, d.dev / (1.4826 * md.mad) AS score FROM d JOIN md USING (measure, year) WHERE md.mad > 0)
SELECT country_code, year, measure, value, median, mad, score FROM s WHERE score > 5
