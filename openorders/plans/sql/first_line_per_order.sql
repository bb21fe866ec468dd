-- uses: flagged_lines, report_cells
SELECT order_key AS order_number, row_id, store, day_key FROM first_lines
