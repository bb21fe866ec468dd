-- uses: flagged_lines, report_cells, known_grid
, axis AS (SELECT day_key, row_number() OVER (ORDER BY day_key) AS k, max(day_key) OVER () AS latest FROM known_axis),
rows AS (
  SELECT store, k, CASE WHEN store IS NOT NULL AND order_count = 0 THEN '' ELSE order_count::VARCHAR END AS cell,
    store IS NOT NULL AND order_count > 0 AND day_key < latest AS late
  FROM known_grid JOIN axis USING (day_key) WHERE level IN ('cell', 'day_total')
  UNION ALL SELECT store, 1e9, order_count::VARCHAR, false FROM known_grid WHERE level IN ('store_total', 'grand_total')
  UNION ALL SELECT DISTINCT store, 0, coalesce(store, 'Grand Total'), false FROM known_grid WHERE level IN ('store_total', 'grand_total')
)
SELECT 1::BIGINT AS row_no, list_concat(['Store / Nickname'], (SELECT coalesce(list(CASE
    WHEN regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL
    THEN strftime(try_strptime(day_key, '%Y-%m-%d'), '%d-%b') ELSE day_key END ORDER BY k), []) FROM axis), ['Grand Total']) AS cells,
  list_transform(range(2 + (SELECT count(*) FROM axis)), lambda i: false) AS overdue
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY store IS NULL, store), list(cell ORDER BY k), list(late ORDER BY k)
FROM rows GROUP BY store
