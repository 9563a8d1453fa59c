-- Each bloc member's part in the bloc's GDP change from 2000 to 2024, ranked by change.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT e.bloc, p.country_code, p.year, p.gdp_usd AS value
  FROM p JOIN economies e ON e.code = p.country_code
  WHERE e.bloc IS NOT NULL AND p.gdp_usd IS NOT NULL AND p.gdp_usd <> 0 AND p.year IN (2000, 2024)
), ends AS (
  SELECT bloc, country_code,
    max(CASE WHEN year = 2000 THEN value END) AS start_value,
    max(CASE WHEN year = 2024 THEN value END) AS end_value
  FROM v GROUP BY bloc, country_code
), b AS (
  SELECT *, end_value - start_value AS change FROM ends
  WHERE start_value IS NOT NULL AND end_value IS NOT NULL
), t AS (
  SELECT *, sum(change) OVER (PARTITION BY bloc) AS bloc_change,
    sum(start_value) OVER (PARTITION BY bloc) AS bloc_start,
    sum(end_value) OVER (PARTITION BY bloc) AS bloc_end
  FROM b
)
SELECT bloc, country_code, start_value, end_value, change, bloc_change,
  CASE WHEN bloc_start > 0 THEN (bloc_end / bloc_start - 1) * 100 END AS bloc_growth_pct,
  CASE WHEN bloc_change <> 0 THEN change / bloc_change * 100 END AS contribution_pct,
  CAST(rank() OVER (PARTITION BY bloc ORDER BY change DESC) AS INTEGER) AS rank
FROM t
