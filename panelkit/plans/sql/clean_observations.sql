-- Conformed long table: distinct rows that break no rule, names from the catalogs.
WITH d AS (SELECT DISTINCT * FROM observations)
SELECT d.obs_id, d.run_id, e.code AS country_code, e.name AS country_name, d.indicator_code,
       i.column_name AS indicator_name, d.year, d.value, d.fetched_at, d.loaded_at
FROM d
JOIN economies e ON e.code = upper(trim(d.country_code))
JOIN indicators i ON i.indicator_code = d.indicator_code
WHERE trim(d.country_code) <> '' AND d.year BETWEEN 2000 AND 2024
  AND d.value IS NOT NULL AND NOT isnan(d.value)
