-- Every ancestor of every economy, with its distance.
WITH RECURSIVE c(code, ancestor_code, depth, path) AS (
  SELECT code, parent_code, 1, [code, parent_code] FROM economies WHERE parent_code IS NOT NULL AND parent_code <> code
  UNION ALL
  SELECT c.code, e.parent_code, c.depth + 1, list_append(c.path, e.parent_code)
  FROM c JOIN economies e ON e.code = c.ancestor_code
  WHERE e.parent_code IS NOT NULL AND NOT list_contains(c.path, e.parent_code)
)
SELECT code, ancestor_code, CAST(depth AS INTEGER) AS depth FROM c
