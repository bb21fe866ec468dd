-- uses: flagged_lines, report_cells, known_grid
SELECT level, store, day_key, order_count FROM known_grid
