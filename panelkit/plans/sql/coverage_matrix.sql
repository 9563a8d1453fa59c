-- Economies reporting anything / a usable value, per wide measure and year.
SELECT o.indicator_code, o.year,
       count(DISTINCT upper(trim(o.country_code))) AS entities_reported,
       count(DISTINCT upper(trim(o.country_code))) FILTER (WHERE o.value IS NOT NULL AND NOT isnan(o.value)) AS entities_with_value
FROM observations o
WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
  AND o.indicator_code IN (SELECT indicator_code FROM indicators WHERE wide_position IS NOT NULL)
GROUP BY o.indicator_code, o.year
