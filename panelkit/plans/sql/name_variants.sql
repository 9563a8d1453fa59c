-- Stored names that differ from the catalog name, by kind of difference.
WITH d AS (SELECT DISTINCT obs_id, upper(trim(country_code)) AS country_code, country_name FROM observations),
v AS (
  SELECT d.country_code, d.country_name AS variant, e.name AS catalog_name, count(*) AS rows
  FROM d JOIN economies e ON e.code = d.country_code
  GROUP BY d.country_code, d.country_name, e.name)
SELECT country_code, variant, catalog_name, rows,
  CASE
    WHEN variant IS NULL THEN 'null'
    WHEN nfc_normalize(variant) = nfc_normalize(catalog_name) THEN 'unicode_form'
    WHEN lower(trim(nfc_normalize(variant))) = lower(trim(nfc_normalize(catalog_name))) THEN 'case_or_space'
    ELSE 'other'
  END AS kind
FROM v WHERE variant IS DISTINCT FROM catalog_name
