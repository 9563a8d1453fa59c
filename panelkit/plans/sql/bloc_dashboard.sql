-- Dashboard row per bloc and year.
WITH p AS (SELECT DISTINCT * FROM panel_published), b AS (
  SELECT e.bloc, p.year, p.country_code,
    CASE WHEN gdp_usd <> 0 THEN gdp_usd END AS gdp, gdp_growth_pct AS growth,
    CASE WHEN exports_usd <> 0 THEN exports_usd END AS ex, CASE WHEN imports_usd <> 0 THEN imports_usd END AS im
  FROM p JOIN economies e ON e.code = p.country_code WHERE e.bloc IS NOT NULL
), a AS (
  SELECT bloc, year, count(*) AS members, sum(gdp) AS total_gdp,
    arg_min(country_code, (-gdp, country_code)) FILTER (WHERE gdp IS NOT NULL) AS largest_member,
    max(gdp) AS largest_gdp,
    sum(ex - im) FILTER (WHERE ex IS NOT NULL AND im IS NOT NULL) AS trade_balance,
    sum(gdp * growth) FILTER (WHERE gdp IS NOT NULL AND growth IS NOT NULL) AS wg,
    sum(gdp) FILTER (WHERE gdp IS NOT NULL AND growth IS NOT NULL) AS wgdp
  FROM b GROUP BY bloc, year
)
SELECT a.bloc, a.year, a.members, a.total_gdp,
  CASE WHEN pr.total_gdp > 0 THEN (a.total_gdp / pr.total_gdp - 1) * 100 END AS gdp_change_pct,
  a.largest_member, a.largest_gdp / a.total_gdp * 100 AS largest_share_pct, a.trade_balance,
  CASE WHEN a.wgdp <> 0 THEN a.wg / a.wgdp END AS weighted_growth
FROM a LEFT JOIN a pr ON pr.bloc = a.bloc AND pr.year = a.year - 1
