-- uses: flagged_lines, report_cells
SELECT store, day_key, order_count FROM cells WHERE day_key <> 'Unknown Date'
