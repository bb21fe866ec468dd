-- uses: flagged_lines
, exports AS (
  SELECT file_id, lag(file_id) OVER (PARTITION BY account_scope ORDER BY exported_at, file_id) AS previous_file_id
  FROM export_files WHERE file_id IN (SELECT file_id FROM export_lines)
),
open_orders AS (SELECT DISTINCT file_id, order_key FROM flagged_lines WHERE NOT excluded)
SELECT e.file_id, e.previous_file_id,
  (SELECT count(*) FROM open_orders o WHERE o.file_id = e.file_id AND NOT EXISTS (
     FROM open_orders p WHERE p.file_id = e.previous_file_id AND p.order_key = o.order_key)) AS added,
  (SELECT count(*) FROM open_orders o JOIN open_orders p USING (order_key)
   WHERE o.file_id = e.file_id AND p.file_id = e.previous_file_id) AS carried,
  (SELECT count(*) FROM open_orders p WHERE p.file_id = e.previous_file_id AND NOT EXISTS (
     FROM open_orders o WHERE o.file_id = e.file_id AND o.order_key = p.order_key)) AS gone
FROM exports e
