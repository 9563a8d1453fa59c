-- Countries ranked by GDP each year, with places moved.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT p.country_code, p.year, p.gdp_usd AS value FROM p JOIN economies e ON e.code = p.country_code
  WHERE e.kind = 'country' AND p.gdp_usd IS NOT NULL AND p.gdp_usd <> 0
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank FROM v)
SELECT r.country_code, r.year, r.value, r.rank, CAST(pr.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r pr ON pr.country_code = r.country_code AND pr.year = r.year - 1
