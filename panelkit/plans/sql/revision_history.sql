-- Per cell: rows, distinct values, runs, first and latest value and the spread.
WITH u AS (
  SELECT DISTINCT upper(trim(o.country_code)) AS country_code, o.indicator_code, o.year, o.value,
         o.fetched_at, o.run_id, o.obs_id
  FROM observations o
  WHERE upper(trim(o.country_code)) <> '' AND o.year BETWEEN 2000 AND 2024
    AND o.value IS NOT NULL AND NOT isnan(o.value)
    AND o.indicator_code IN (SELECT indicator_code FROM indicators)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at, obs_id) AS rf,
            row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at DESC, obs_id DESC) AS rl
  FROM u
)
SELECT country_code, indicator_code, year,
       count(*) AS n_rows, count(DISTINCT value) AS n_values, count(DISTINCT run_id) AS n_runs,
       max(value) FILTER (WHERE rf = 1) AS first_value,
       max(value) FILTER (WHERE rl = 1) AS latest_value,
       max(value) - min(value) AS value_range
FROM r GROUP BY country_code, indicator_code, year
