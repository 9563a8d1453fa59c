-- KPI comparison per economy, 2000-2024.
WITH p AS (SELECT DISTINCT * FROM panel_published WHERE year BETWEEN 2000 AND 2024), l AS (
  SELECT * FROM (UNPIVOT p ON gdp_growth_pct, inflation_pct, unemployment_pct, debt_pct_gdp, fdi_inflows_usd,
    internet_users_pct, life_expectancy INTO NAME kpi VALUE value)
  WHERE value IS NOT NULL AND (value <> 0 OR kpi IN ('gdp_growth_pct', 'inflation_pct'))
), a AS (
  SELECT country_code, kpi, CAST(count(*) AS INTEGER) AS years, avg(value) AS mean_value,
         stddev_samp(value) AS stddev_value FROM l GROUP BY country_code, kpi)
SELECT *, CAST(rank() OVER (PARTITION BY kpi ORDER BY
  CASE WHEN kpi IN ('gdp_growth_pct', 'fdi_inflows_usd', 'internet_users_pct', 'life_expectancy')
       THEN -mean_value ELSE mean_value END) AS INTEGER) AS rank
FROM a
