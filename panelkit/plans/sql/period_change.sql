-- GDP change on the previous year, NULL across gaps.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0
)
SELECT v.country_code, v.year, v.value, pv.value AS prev_value, v.value - pv.value AS change,
  CASE WHEN pv.value > 0 THEN (v.value / pv.value - 1) * 100 END AS pct_change
FROM v LEFT JOIN v pv ON pv.country_code = v.country_code AND pv.year = v.year - 1
