-- uses: flagged_lines, report_cells
SELECT store, day_key, order_count,
  day_key < (SELECT max(day_key) FROM cells WHERE day_key <> 'Unknown Date') AS overdue
FROM cells WHERE day_key <> 'Unknown Date'
