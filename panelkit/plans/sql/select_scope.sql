-- Observations of the Meridian Five members, the wide measures and 2000-2024.
SELECT DISTINCT o.obs_id, o.run_id, upper(trim(o.country_code)) AS country_code, o.country_name,
       o.indicator_code, o.indicator_name, o.year, o.value, o.fetched_at, o.loaded_at
FROM observations o
WHERE upper(trim(o.country_code)) IN (SELECT code FROM economies WHERE bloc = 'Meridian Five')
  AND o.indicator_code IN (SELECT indicator_code FROM indicators WHERE wide_position IS NOT NULL)
  AND o.year BETWEEN 2000 AND 2024
