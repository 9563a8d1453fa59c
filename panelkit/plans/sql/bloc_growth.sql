-- Each bloc's combined GDP in the first and last year from 2000 to 2024 that all its members report.
WITH v AS (
  SELECT e.bloc, p.country_code, p.year, p.gdp_usd AS value
  FROM (SELECT DISTINCT * FROM panel_published) p JOIN economies e ON e.code = p.country_code
  WHERE e.bloc IS NOT NULL AND isfinite(p.gdp_usd) AND p.gdp_usd <> 0 AND p.year BETWEEN 2000 AND 2024
), m AS (
  SELECT bloc, count(DISTINCT country_code) AS members FROM v GROUP BY bloc
), t AS (
  SELECT bloc, m.members, year, sum(value) AS total
  FROM v JOIN m USING (bloc) GROUP BY bloc, m.members, year
  HAVING count(DISTINCT country_code) = m.members
), ends AS (
  SELECT bloc, members, min(year) AS first_year, arg_min(total, year) AS first_total,
    max(year) AS last_year, arg_max(total, year) AS last_total
  FROM t GROUP BY bloc, members
)
SELECT *, last_total - first_total AS abs_change,
  CASE WHEN first_total > 0 THEN (last_total / first_total - 1) * 100 END AS pct_change
FROM ends
