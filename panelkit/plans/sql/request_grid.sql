-- One request per country and wide indicator.
SELECT e.code AS country_code, i.indicator_code, 2000 AS start_year, 2024 AS end_year,
  'https://api.example.org/v2/country/' || e.code || '/indicator/' || i.indicator_code ||
  '?format=json&date=2000:2024&per_page=100' AS url
FROM economies e, indicators i
WHERE e.kind = 'country' AND i.wide_position IS NOT NULL
