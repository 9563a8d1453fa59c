-- For each bloc and question, the member that leads or lags; the scores are weighted means of standardised figures.
WITH p AS (
  SELECT DISTINCT * FROM panel_published
), v AS (
  UNPIVOT (SELECT * EXCLUDE (country_name, load_date) FROM p)
  ON COLUMNS(* EXCLUDE (country_code, year)) INTO NAME measure VALUE value
), known AS (
  SELECT * FROM v WHERE isfinite(value)
    AND (value <> 0 OR measure IN ('gdp_growth_pct', 'population_growth_pct', 'inflation_pct'))
), m AS (
  SELECT e.bloc, k.* FROM known k JOIN economies e ON e.code = k.country_code
  WHERE e.bloc IS NOT NULL AND year BETWEEN 2000 AND 2024
), w(question, measure, weight) AS (
  VALUES ('potential', 'gdp_growth_pct', 2.0), ('potential', 'population_growth_pct', 1.0), ('potential', 'internet_users_pct', 1.0),
    ('potential', 'fdi_inflows_usd', 1.0), ('potential', 'inflation_pct', -1.0), ('potential', 'debt_pct_gdp', -1.0),
    ('investors', 'gdp_usd', 1.0), ('investors', 'gdp_growth_pct', 1.5), ('investors', 'fdi_inflows_usd', 1.5), ('investors', 'inflation_pct', -1.0),
    ('investors', 'debt_pct_gdp', -1.0), ('investors', 'unemployment_pct', -1.0), ('investors', 'trade_pct_gdp', 0.5)
), means AS (
  SELECT country_code, measure, avg(value) AS mean FROM known WHERE year BETWEEN 2015 AND 2024 GROUP BY ALL
), z AS (
  SELECT country_code, measure, (mean - avg(mean) OVER (PARTITION BY measure)) / nullif(stddev_pop(mean) OVER (PARTITION BY measure), 0) AS z FROM means
), scores AS (
  SELECT question, country_code, sum(z * weight) / sum(abs(weight)) AS value
  FROM z JOIN w USING (measure) WHERE z IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
), balance AS (
  SELECT bloc, country_code, year, max(value) FILTER (measure = 'exports_usd') - max(value) FILTER (measure = 'imports_usd') AS value
  FROM m GROUP BY ALL
), figures AS (
  SELECT bloc, 'growth' AS question, country_code, avg(value) AS value, -1 AS sign FROM m WHERE measure = 'gdp_growth_pct' GROUP BY ALL
  UNION ALL SELECT bloc, 'investment', country_code, sum(value), -1 FROM m WHERE measure = 'fdi_inflows_usd' GROUP BY ALL
  UNION ALL SELECT bloc, 'trade', country_code, arg_max(value, year), -1 FROM balance WHERE value IS NOT NULL GROUP BY ALL
  UNION ALL SELECT bloc, 'unemployment', country_code, arg_max(value, year), -1 FROM m WHERE measure = 'unemployment_pct' GROUP BY ALL
  UNION ALL SELECT bloc, 'debt', country_code, arg_max(value, year), 1 FROM m WHERE measure = 'debt_pct_gdp' GROUP BY ALL
  UNION ALL SELECT bloc, 'shock', country_code, value, 1 FROM m WHERE measure = 'gdp_growth_pct' AND year = 2020
  UNION ALL SELECT b.bloc, question, country_code, value, -1 FROM scores JOIN (SELECT DISTINCT bloc, country_code FROM m) b USING (country_code)
), first AS (
  SELECT *, row_number() OVER (PARTITION BY bloc, question ORDER BY sign * value, country_code) AS place FROM figures
), growth AS (
  WITH v AS (
    SELECT e.bloc, p.country_code, p.year, p.gdp_usd AS value
    FROM (SELECT DISTINCT * FROM panel_published) p JOIN economies e ON e.code = p.country_code
    WHERE e.bloc IS NOT NULL AND isfinite(p.gdp_usd) AND p.gdp_usd <> 0 AND p.year BETWEEN 2000 AND 2024
  ), m AS (
    SELECT bloc, count(DISTINCT country_code) AS members FROM v GROUP BY bloc
  ), t AS (
    SELECT bloc, m.members, year, sum(value) AS total
    FROM v JOIN m USING (bloc) GROUP BY bloc, m.members, year
    HAVING count(DISTINCT country_code) = m.members
  ), ends AS (
    SELECT bloc, members, min(year) AS first_year, arg_min(total, year) AS first_total,
      max(year) AS last_year, arg_max(total, year) AS last_total
    FROM t GROUP BY bloc, members
  )
  SELECT *, last_total - first_total AS abs_change,
    CASE WHEN first_total > 0 THEN (last_total / first_total - 1) * 100 END AS pct_change
  FROM ends
)
SELECT first.bloc, question, country_code, e.name AS country_name, value FROM first LEFT JOIN economies e ON e.code = country_code WHERE place = 1
UNION ALL SELECT bloc, 'gdp_change', NULL, NULL, pct_change FROM growth WHERE pct_change IS NOT NULL
