-- Economies by mean GDP growth 2000-2024.
WITH p AS (SELECT DISTINCT * FROM panel_published), a AS (
  SELECT country_code, CAST(count(*) AS INTEGER) AS years, avg(gdp_growth_pct) AS mean_rate
  FROM p WHERE gdp_growth_pct IS NOT NULL AND year BETWEEN 2000 AND 2024 GROUP BY country_code)
SELECT *, CAST(rank() OVER (ORDER BY mean_rate DESC) AS INTEGER) AS rank_fastest,
          CAST(rank() OVER (ORDER BY mean_rate ASC) AS INTEGER) AS rank_slowest FROM a
