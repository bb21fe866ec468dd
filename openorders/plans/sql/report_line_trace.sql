-- uses: flagged_lines, report_cells
SELECT l.row_id, CASE WHEN l.excluded THEN 'excluded' WHEN l.row_id = f.row_id THEN 'counted' ELSE 'repeat' END AS outcome,
  f.row_id AS counted_row_id, f.store, f.day_key
FROM flagged_lines l LEFT JOIN first_lines f USING (order_key)
