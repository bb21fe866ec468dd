-- uses: flagged_lines
, v AS (
  SELECT f.order_id, f.row_id, f.status_norm, e.exported_at, f.file_id, f.line_no
  FROM flagged_lines f JOIN export_files e USING (file_id)
),
s AS (
  SELECT order_id, row_id, status_norm,
    lag(row_id) OVER w AS from_row_id, lag(status_norm) OVER w AS from_status
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY exported_at, file_id, line_no)
)
SELECT order_id, from_row_id, row_id AS to_row_id, from_status, status_norm AS to_status
FROM s WHERE from_row_id IS NOT NULL AND from_status <> status_norm
