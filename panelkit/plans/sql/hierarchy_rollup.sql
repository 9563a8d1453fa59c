-- GDP and population summed over leaf descendants, per economy and year.
WITH RECURSIVE c(code, ancestor_code, depth, path) AS (
  SELECT code, parent_code, 1, [code, parent_code] FROM economies WHERE parent_code IS NOT NULL AND parent_code <> code
  UNION ALL
  SELECT c.code, e.parent_code, c.depth + 1, list_append(c.path, e.parent_code)
  FROM c JOIN economies e ON e.code = c.ancestor_code
  WHERE e.parent_code IS NOT NULL AND NOT list_contains(c.path, e.parent_code)
), leaf AS (
  SELECT code FROM economies WHERE code NOT IN (SELECT parent_code FROM economies WHERE parent_code IS NOT NULL)
), p AS (SELECT DISTINCT * FROM panel_published), v AS (
  SELECT country_code, year, 'gdp_usd' AS measure, gdp_usd AS value FROM p WHERE gdp_usd IS NOT NULL AND gdp_usd <> 0
  UNION ALL
  SELECT country_code, year, 'population', population FROM p WHERE population IS NOT NULL AND population <> 0
)
SELECT c.ancestor_code AS code, v.year, v.measure, sum(v.value) AS leaf_sum, count(*) AS leaves
FROM c JOIN leaf ON leaf.code = c.code JOIN v ON v.country_code = c.code
WHERE c.ancestor_code IN (SELECT code FROM economies)
GROUP BY c.ancestor_code, v.year, v.measure
