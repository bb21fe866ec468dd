-- All CSV and workbook exports as one conformed line table.
, _kinds AS (
  SELECT file_id, file_name,
    CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv' WHEN lower(file_name) LIKE '%.xls' THEN 'unreadable'
         ELSE 'workbook' END AS kind
  FROM export_files
),
_positions AS (
  SELECT file_id,
    max(position) FILTER (WHERE field = 'order_number') AS p_order_number,
    max(position) FILTER (WHERE field = 'payment_status') AS p_payment_status,
    max(position) FILTER (WHERE field = 'payment_method') AS p_payment_method,
    max(position) FILTER (WHERE field = 'store') AS p_store,
    max(position) FILTER (WHERE field = 'order_date') AS p_order_date,
    count(position) AS resolved
  FROM mapping GROUP BY file_id
),
scanned AS (
  SELECT file_id, line_no, coalesce(order_number, '') AS order_number,
    coalesce(payment_status, '') AS payment_status, coalesce(payment_methods, '') AS payment_method,
    coalesce(nickname, '') AS store, coalesce(ordered_date, '') AS order_date_raw,
    coalesce(merchant_id, '') AS account
  FROM export_lines WHERE file_id IN (SELECT file_id FROM _kinds WHERE kind = 'csv')
  UNION ALL
  SELECT s.file_id, s.row_idx AS line_no,
    coalesce(regexp_replace(s.cells[p.p_order_number + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS order_number,
    coalesce(regexp_replace(s.cells[p.p_payment_status + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS payment_status,
    coalesce(regexp_replace(s.cells[p.p_payment_method + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS payment_method,
    coalesce(regexp_replace(s.cells[p.p_store + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS store,
    coalesce(regexp_replace(s.cells[p.p_order_date + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS order_date_raw,
    CASE WHEN d.position IS NULL THEN NULL ELSE coalesce(regexp_replace(s.cells[d.position + 1], '^{WS}+|{WS}+$', '', 'g'), '') END AS account
  FROM sheet s
  JOIN _positions p ON p.file_id = s.file_id AND p.resolved = 5
  LEFT JOIN detection d ON d.file_id = s.file_id
  WHERE s.row_idx >= 1 AND s.file_id IN (SELECT file_id FROM _kinds WHERE kind = 'workbook')
)
