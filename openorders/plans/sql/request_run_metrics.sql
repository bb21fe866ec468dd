-- uses: workbook_headers, workbook_mapping, scanned_exports, scanned_as_lines, flagged_lines
-- source: scanned_lines
, left_out AS (
  SELECT file_id, CASE WHEN file_id NOT IN (SELECT file_id FROM sheet_rows) THEN 'unreadable'
    WHEN file_id NOT IN (SELECT file_id FROM first_sheet) THEN 'no_populated_sheet'
    WHEN file_id IN (SELECT file_id FROM mapping WHERE position IS NULL) THEN 'unmapped_fields' END AS reason
  FROM export_files WHERE lower(file_name) NOT LIKE '%.csv'
),
counts AS (
  SELECT r.request_id, count(f.file_id) AS original_lines, count(*) FILTER (WHERE f.excluded) AS excluded_lines,
    count(*) FILTER (WHERE NOT f.excluded) AS kept_lines,
    count(DISTINCT f.order_key) FILTER (WHERE NOT f.excluded) AS unique_orders
  FROM report_requests r LEFT JOIN flagged_lines f
    ON f.file_id = r.file_id AND (r.account IS NULL OR contains(upper(f.merchant_id), upper(r.account)))
  GROUP BY r.request_id
)
SELECT request_id, CASE WHEN r.file_id NOT IN (SELECT file_id FROM export_files) THEN 'unknown_file'
    WHEN reason IS NOT NULL THEN reason WHEN kept_lines = 0 THEN 'no_lines' ELSE 'ok' END AS status,
  original_lines, excluded_lines, kept_lines, unique_orders
FROM report_requests r JOIN counts USING (request_id) LEFT JOIN left_out o ON o.file_id = r.file_id
