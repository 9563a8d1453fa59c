-- Sums of additive measures per bloc and year.
WITH p AS (SELECT DISTINCT * FROM panel_published)
SELECT e.bloc, p.year,
  sum(CASE WHEN gdp_usd <> 0 THEN gdp_usd END) AS gdp_usd,
  sum(CASE WHEN population <> 0 THEN population END) AS population,
  sum(CASE WHEN exports_usd <> 0 THEN exports_usd END) AS exports_usd,
  sum(CASE WHEN imports_usd <> 0 THEN imports_usd END) AS imports_usd,
  sum(CASE WHEN fdi_inflows_usd <> 0 THEN fdi_inflows_usd END) AS fdi_inflows_usd,
  count(*) AS members,
  count(CASE WHEN gdp_usd <> 0 THEN gdp_usd END) AS gdp_members
FROM p JOIN economies e ON e.code = p.country_code
WHERE e.bloc IS NOT NULL
GROUP BY e.bloc, p.year
