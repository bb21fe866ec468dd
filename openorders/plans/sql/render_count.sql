-- uses: flagged_lines, report_cells, known_grid
SELECT level, store, day_key,
  CASE WHEN order_count = 0 THEN '-' ELSE CAST(order_count AS VARCHAR) END AS screen_text,
  CASE WHEN level = 'cell' AND order_count = 0 THEN '' ELSE CAST(order_count AS VARCHAR) END AS workbook_text
FROM known_grid
