-- GDP around the 2020 shock.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p
  WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0 AND year BETWEEN 2019 AND 2021
), a AS (
  SELECT country_code, max(value) FILTER (WHERE year = 2019) AS before,
    max(value) FILTER (WHERE year = 2020) AS during, max(value) FILTER (WHERE year = 2021) AS after
  FROM v GROUP BY country_code)
SELECT *, before - during AS "drop", after - during AS rebound,
  CASE WHEN before > 0 THEN (before - during) / before * 100 END AS drop_pct, during < before AS shrank FROM a
