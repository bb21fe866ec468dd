-- Known-days grid: every store x known day key (zeros included) plus totals
-- that leave 'Unknown Date' out; every store keeps a store total.
, known_axis AS (SELECT DISTINCT day_key FROM cells WHERE day_key <> 'Unknown Date'),
all_stores AS (SELECT DISTINCT store FROM cells),
known_grid AS (
  SELECT 'cell' AS level, s.store, a.day_key, coalesce(c.order_count, 0)::BIGINT AS order_count
  FROM all_stores s JOIN known_axis a ON true
  LEFT JOIN cells c ON c.store = s.store AND c.day_key = a.day_key
  UNION ALL
  SELECT 'store_total', store, NULL,
         sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT
  FROM cells GROUP BY store
  UNION ALL
  SELECT 'day_total', NULL, day_key, sum(order_count)::BIGINT
  FROM cells WHERE day_key <> 'Unknown Date' GROUP BY day_key
  UNION ALL
  SELECT 'grand_total', NULL, NULL,
         sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT
  FROM cells
)
