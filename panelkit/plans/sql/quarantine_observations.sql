-- Rows that break a rule, with the first rule broken.
WITH d AS (SELECT DISTINCT * FROM observations), r AS (
  SELECT d.obs_id,
    CASE
      WHEN d.country_code IS NULL OR trim(d.country_code) = '' THEN 'missing_code'
      WHEN upper(trim(d.country_code)) NOT IN (SELECT code FROM economies) THEN 'unknown_entity'
      WHEN d.indicator_code IS NULL OR d.indicator_code NOT IN (SELECT indicator_code FROM indicators) THEN 'unknown_indicator'
      WHEN d.year NOT BETWEEN 2000 AND 2024 THEN 'year_out_of_range'
      WHEN d.value IS NULL OR isnan(d.value) THEN 'missing_value'
    END AS reason
  FROM d)
SELECT obs_id, reason FROM r WHERE reason IS NOT NULL
