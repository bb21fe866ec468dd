-- uses: flagged_lines, report_cells
, folded AS (
  SELECT store, day_key, count(*)::BIGINT AS order_count FROM first_lines
  WHERE (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) GROUP BY store, day_key
)
SELECT store, day_key, order_count, day_key < (SELECT max(day_key) FROM folded) AS overdue
FROM folded
