-- uses: flagged_lines, report_cells, known_grid
SELECT store,
  row_number() OVER (ORDER BY store IS NULL, store)::BIGINT AS row_pos,
  order_count AS total
FROM known_grid WHERE level IN ('store_total', 'grand_total')
