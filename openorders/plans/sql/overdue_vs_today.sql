-- uses: flagged_lines, report_cells
SELECT store, day_key, order_count,
  coalesce((regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) AND try_strptime(day_key, '%Y-%m-%d') < DATE '2026-07-15', false) AS overdue
FROM cells WHERE day_key <> 'Unknown Date'
