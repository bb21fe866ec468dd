-- uses: workbook_headers, workbook_mapping, scanned_exports, scanned_as_lines, flagged_lines
-- source: scanned_lines

, runs AS (SELECT DISTINCT file_id, upper(account) AS run_account FROM report_requests),
run_lines AS (
  SELECT f.*, r.run_account FROM flagged_lines f JOIN runs r ON f.file_id = r.file_id
  WHERE r.run_account IS NULL OR contains(upper(f.merchant_id), r.run_account)
)

, run_unique AS (
  SELECT file_id, run_account, count(DISTINCT order_key) AS u FROM run_lines WHERE NOT excluded GROUP BY ALL
)
SELECT q.request_id, upper(q.account) AS account, array_to_string(r.to_addresses, ', ') AS to_line,
  q.title || ' - ' || upper(q.account) || ' - ' || CAST(day(q.as_of) AS VARCHAR) || CASE WHEN day(q.as_of) BETWEEN 11 AND 13 THEN 'th' WHEN day(q.as_of) % 10 = 1 THEN 'st' WHEN day(q.as_of) % 10 = 2 THEN 'nd' WHEN day(q.as_of) % 10 = 3 THEN 'rd' ELSE 'th' END || ' ' || strftime(q.as_of, '%b') || ' -' || strftime(q.as_of, '%Y') AS subject,
  replace(q.title || '_' || upper(q.account) || '_' || strftime(q.as_of, '%d%b_%Y'), ' ', '_') || '.xlsx' AS file_name,
  coalesce(u.u, 0)::BIGINT AS unique_orders
FROM report_requests q
JOIN recipients r ON upper(r.account) = upper(q.account) AND len(r.to_addresses) > 0
LEFT JOIN run_unique u ON u.file_id = q.file_id AND u.run_account = upper(q.account)
