-- Top 10 economies by FDI inflows summed over 2000-2024.
WITH p AS (SELECT DISTINCT * FROM panel_published), a AS (
  SELECT country_code, sum(fdi_inflows_usd) AS total, CAST(count(*) AS INTEGER) AS years
  FROM p WHERE fdi_inflows_usd IS NOT NULL AND fdi_inflows_usd <> 0 AND year BETWEEN 2000 AND 2024
  GROUP BY country_code), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank FROM a)
SELECT * FROM r WHERE rank <= 10
