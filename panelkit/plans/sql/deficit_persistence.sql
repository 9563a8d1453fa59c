-- Years observed, years in deficit and the longest run of deficit years.
WITH p AS (SELECT DISTINCT * FROM panel_published), b AS (
  SELECT country_code, year, exports_usd < imports_usd AS deficit FROM p
  WHERE exports_usd IS NOT NULL AND exports_usd <> 0 AND imports_usd IS NOT NULL AND imports_usd <> 0
), c AS (
  SELECT country_code, CAST(count(*) AS INTEGER) AS years_observed,
         CAST(count(*) FILTER (WHERE deficit) AS INTEGER) AS deficit_years FROM b GROUP BY country_code
), runs AS (
  SELECT country_code, grp, count(*) AS len, min(year) AS s, max(year) AS e FROM (
    SELECT country_code, year, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS grp
    FROM b WHERE deficit) GROUP BY country_code, grp
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY len DESC, s) AS rn FROM runs)
  WHERE rn = 1)
SELECT c.country_code, c.years_observed, c.deficit_years, CAST(coalesce(best.len, 0) AS INTEGER) AS longest_run,
  best.s AS run_start, best.e AS run_end
FROM c LEFT JOIN best USING (country_code)
