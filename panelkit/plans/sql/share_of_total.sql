-- Member share of bloc GDP per year, with rank inside the bloc.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT e.bloc, p.year, p.country_code, p.gdp_usd AS value
  FROM p JOIN economies e ON e.code = p.country_code
  WHERE e.bloc IS NOT NULL AND p.gdp_usd IS NOT NULL AND p.gdp_usd <> 0
), t AS (SELECT *, sum(value) OVER (PARTITION BY bloc, year) AS bloc_total FROM v)
SELECT bloc, year, country_code, value, bloc_total,
  CASE WHEN bloc_total <> 0 THEN value / bloc_total * 100 END AS share_pct,
  CAST(rank() OVER (PARTITION BY bloc, year ORDER BY value DESC) AS INTEGER) AS rank
FROM t
