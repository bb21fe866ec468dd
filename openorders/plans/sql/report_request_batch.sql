-- uses: workbook_headers, workbook_mapping, scanned_exports, scanned_as_lines, flagged_lines
-- source: scanned_lines

, runs AS (SELECT DISTINCT file_id, upper(account) AS run_account FROM report_requests),
run_lines AS (
  SELECT f.*, r.run_account FROM flagged_lines f JOIN runs r ON f.file_id = r.file_id
  WHERE r.run_account IS NULL OR contains(upper(f.merchant_id), r.run_account)
)

, run_first AS (
  SELECT * FROM run_lines WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY file_id, run_account, order_key ORDER BY line_no) = 1
),
run_cells AS (SELECT file_id, run_account, store, day_key, count(*)::BIGINT AS order_count FROM run_first GROUP BY ALL),
run_latest AS (
  SELECT file_id, run_account, max(day_key) AS latest FROM run_cells WHERE day_key <> 'Unknown Date' GROUP BY ALL
)
SELECT q.request_id, c.store, c.day_key, c.order_count,
  (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue_latest,
  coalesce((regexp_full_match(c.day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(c.day_key, '%Y-%m-%d') IS NOT NULL) AND try_strptime(c.day_key, '%Y-%m-%d') < q.as_of, false) AS overdue_today
FROM report_requests q
JOIN run_cells c ON c.file_id = q.file_id AND c.run_account IS NOT DISTINCT FROM upper(q.account)
LEFT JOIN run_latest l ON l.file_id = c.file_id AND l.run_account IS NOT DISTINCT FROM c.run_account
