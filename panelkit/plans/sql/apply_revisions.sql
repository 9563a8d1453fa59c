-- First observed cell values merged with the latest revision per cell.
WITH u AS (
  SELECT DISTINCT upper(trim(o.country_code)) AS country_code, o.indicator_code, o.year, o.value, o.fetched_at, o.obs_id
  FROM observations o
  WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
    AND o.value IS NOT NULL AND NOT isnan(o.value)
    AND o.indicator_code IN (SELECT indicator_code FROM indicators)
), base AS (
  SELECT country_code, indicator_code, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at, obs_id) AS rn FROM u)
  WHERE rn = 1
), r AS (
  SELECT DISTINCT revision_id, upper(trim(country_code)) AS country_code, indicator_code, year, value, action, valid_from
  FROM revisions WHERE indicator_code IN (SELECT indicator_code FROM indicators) AND year BETWEEN 2000 AND 2024
), dec AS (
  SELECT country_code, indicator_code, year, value, action FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY valid_from DESC, revision_id DESC) AS rn FROM r)
  WHERE rn = 1
), j AS (
  SELECT coalesce(b.country_code, d.country_code) AS country_code, coalesce(b.indicator_code, d.indicator_code) AS indicator_code,
         coalesce(b.year, d.year) AS year, b.value AS bv, d.value AS dv, d.action,
         d.action IS NOT NULL AS has_rev, d.action = 'upsert' AND d.value IS NOT NULL AS sets
  FROM base b FULL JOIN dec d ON b.country_code = d.country_code AND b.indicator_code = d.indicator_code AND b.year = d.year)
SELECT country_code, indicator_code, year, CASE WHEN sets THEN dv ELSE bv END AS value,
  CASE WHEN sets THEN 'revised' ELSE 'observed' END AS origin
FROM j WHERE NOT has_rev OR sets
