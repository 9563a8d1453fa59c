-- Span of each series and the years missing inside it.
WITH u AS (
  SELECT DISTINCT upper(trim(o.country_code)) AS country_code, o.indicator_code, o.year
  FROM observations o
  WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
    AND o.value IS NOT NULL AND NOT isnan(o.value)
    AND o.indicator_code IN (SELECT indicator_code FROM indicators)
)
SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS years_present,
       CAST(max(year) - min(year) + 1 - count(*) AS INTEGER) AS missing_inside
FROM u GROUP BY country_code, indicator_code
