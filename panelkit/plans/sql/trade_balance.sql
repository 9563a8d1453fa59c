-- Exports minus imports, labelled and ranked within the year.
WITH p AS (SELECT DISTINCT * FROM panel_published), b AS (
  SELECT country_code, year, exports_usd - imports_usd AS balance FROM p
  WHERE exports_usd IS NOT NULL AND exports_usd <> 0 AND imports_usd IS NOT NULL AND imports_usd <> 0)
SELECT country_code, year, balance,
  CASE WHEN balance > 0 THEN 'surplus' WHEN balance < 0 THEN 'deficit' ELSE 'balanced' END AS status,
  CAST(rank() OVER (PARTITION BY year ORDER BY balance DESC) AS INTEGER) AS rank
FROM b
