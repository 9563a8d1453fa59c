-- Per fetch run: calls, attempts, rows fetched, failed calls and status counts.
WITH o AS (
  WITH d AS (SELECT DISTINCT * FROM api_responses),
  f AS (SELECT * FROM (SELECT *, max(attempt) OVER (PARTITION BY request_id) AS fa FROM d) WHERE attempt = fa),
fj AS (SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS jb FROM f),
  p AS (
    SELECT *, CASE
        WHEN http_status IS NULL AND error = 'timeout' THEN 0
        WHEN http_status IS NULL THEN 1
        WHEN http_status <> 200 THEN 2
        WHEN jb IS NULL THEN 3
        WHEN json_type(jb) <> 'ARRAY' OR json_array_length(jb) < 2 THEN 4
        WHEN coalesce(json_type(jb, '$[1]'), 'NULL') <> 'ARRAY' OR json_array_length(jb, '$[1]') = 0 THEN 4
        WHEN EXISTS (
          SELECT 1 FROM (SELECT unnest(CAST(json_extract(jb, '$[1]') AS JSON[])) AS r)
          WHERE json_type(r, '$.value') IS NULL
             OR json_type(r, '$.value') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
             OR json_extract_string(r, '$.date') IS NULL
             OR NOT regexp_full_match(json_extract_string(r, '$.date'), '[0-9]{4}')) THEN 5
        ELSE 6 END AS chk
    FROM fj),
  q AS (
    SELECT *, CASE WHEN chk = 6 THEN json_array_length(jb, '$[1]') ELSE 0 END AS recs,
      CASE WHEN chk = 6 THEN (SELECT count(*) FROM (SELECT unnest(CAST(json_extract(jb, '$[1]') AS JSON[])) AS r)
                              WHERE json_type(r, '$.value') = 'NULL') ELSE 0 END AS nulls
    FROM p),
  g AS (
    SELECT request_id, run_id, country_code, indicator_code, min(chk) AS chk, max(attempt) AS attempts,
           count(DISTINCT page) AS pages, sum(recs) AS recs, sum(nulls) AS nulls
    FROM q GROUP BY request_id, run_id, country_code, indicator_code)
  SELECT request_id, run_id, country_code, indicator_code,
    CASE chk WHEN 0 THEN 'timeout' WHEN 1 THEN 'error' WHEN 2 THEN 'http_error' WHEN 3 THEN 'error'
             WHEN 4 THEN 'no_data' WHEN 5 THEN 'bad_record' ELSE 'ok' END AS status,
    CAST(attempts AS INTEGER) AS attempts, CAST(pages AS INTEGER) AS pages,
    CAST(CASE WHEN chk = 6 THEN recs ELSE 0 END AS BIGINT) AS records,
    CAST(CASE WHEN chk = 6 THEN nulls ELSE 0 END AS BIGINT) AS null_values
  FROM g
)
SELECT run_id, count(*) AS calls, CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(records) AS BIGINT) AS rows_fetched,
  count(*) FILTER (WHERE status <> 'ok' OR records = 0) AS failed_calls,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'no_data') AS no_data,
  count(*) FILTER (WHERE status = 'timeout') AS timeout, count(*) FILTER (WHERE status = 'http_error') AS http_error,
  count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'bad_record') AS bad_record
FROM o GROUP BY run_id
