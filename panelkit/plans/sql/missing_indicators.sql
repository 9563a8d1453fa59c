-- Wide measures without any usable observation.
SELECT i.indicator_code, i.column_name, i.wide_position
FROM indicators i
WHERE i.wide_position IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM observations o
  WHERE o.indicator_code = i.indicator_code AND upper(trim(o.country_code)) <> ''
    AND o.year BETWEEN 2000 AND 2024 AND o.value IS NOT NULL AND NOT isnan(o.value))
