-- Repeated and conflicting rows per table, by identifying key.
WITH o AS (SELECT obs_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM observations) GROUP BY 1),
a AS (SELECT response_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM api_responses) GROUP BY 1),
r AS (SELECT revision_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM revisions) GROUP BY 1),
p AS (SELECT country_code, year, count(*) AS v FROM (SELECT DISTINCT * FROM panel_published) GROUP BY 1, 2)
SELECT 'observations' AS table_name, (SELECT count(*) FROM observations) AS rows, (SELECT count(*) FROM o) AS distinct_keys,
  (SELECT count(*) FROM observations) - (SELECT count(*) FROM o) AS extra_copies, (SELECT count(*) FROM o WHERE v > 1) AS conflicting_keys
UNION ALL
SELECT 'api_responses', (SELECT count(*) FROM api_responses), (SELECT count(*) FROM a),
  (SELECT count(*) FROM api_responses) - (SELECT count(*) FROM a), (SELECT count(*) FROM a WHERE v > 1)
UNION ALL
SELECT 'revisions', (SELECT count(*) FROM revisions), (SELECT count(*) FROM r),
  (SELECT count(*) FROM revisions) - (SELECT count(*) FROM r), (SELECT count(*) FROM r WHERE v > 1)
UNION ALL
SELECT 'panel_published', (SELECT count(*) FROM panel_published), (SELECT count(*) FROM p),
  (SELECT count(*) FROM panel_published) - (SELECT count(*) FROM p), (SELECT count(*) FROM p WHERE v > 1)
