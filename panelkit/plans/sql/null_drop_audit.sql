-- Rows before and after dropping NULL and NaN values, per stored indicator code.
WITH d AS (SELECT DISTINCT * FROM observations)
SELECT indicator_code, count(*) AS rows_before,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS rows_after,
       count(*) - count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS removed
FROM d GROUP BY indicator_code
