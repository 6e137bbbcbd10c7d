-- Per valid request and planned day: OK, WARN or SKIPPED from the five checks on the day's rows.
WITH plan AS (:plan),
checks AS (:checks),
verdict AS (SELECT bkey, min(rows_checked) AS n, bool_and(status = 'PASS') AS healthy FROM checks GROUP BY bkey)
SELECT p.request_id, p.day,
  CASE WHEN p.mode <> 'rebuild' AND coalesce(v.n, 0) = 0 THEN 'SKIPPED' WHEN v.healthy THEN 'OK' ELSE 'WARN' END AS status,
  CASE WHEN p.mode <> 'rebuild' AND coalesce(v.n, 0) = 0 THEN 'API returned no data'
       WHEN v.healthy THEN 'All checks passed' ELSE 'Some checks failed' END AS note
FROM plan p LEFT JOIN verdict v ON v.bkey = {'request_id': p.request_id, 'day': p.day}
