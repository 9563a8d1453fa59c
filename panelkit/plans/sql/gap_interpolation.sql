-- GDP with interior gaps filled on a straight line.
WITH p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, gdp_usd AS value FROM p WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0
), s AS (
  SELECT country_code, unnest(range(min(year), max(year) + 1)) AS year FROM v GROUP BY country_code
), j AS (
  SELECT s.country_code, CAST(s.year AS INTEGER) AS year, v.value,
    (SELECT max(a.year) FROM v a WHERE a.country_code = s.country_code AND a.year <= s.year) AS ya,
    (SELECT min(b.year) FROM v b WHERE b.country_code = s.country_code AND b.year >= s.year) AS yb
  FROM s LEFT JOIN v ON v.country_code = s.country_code AND v.year = s.year
)
SELECT j.country_code, j.year,
  CASE WHEN j.value IS NOT NULL THEN j.value
       ELSE va.value + (vb.value - va.value) * (j.year - j.ya) / (j.yb - j.ya) END AS value,
  j.value IS NULL AS interpolated
FROM j JOIN v va ON va.country_code = j.country_code AND va.year = j.ya
       JOIN v vb ON vb.country_code = j.country_code AND vb.year = j.yb
