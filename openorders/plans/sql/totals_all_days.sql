-- uses: flagged_lines, report_cells
SELECT 'cell' AS level, s.store, d.day_key, coalesce(c.order_count, 0)::BIGINT AS order_count
FROM (SELECT DISTINCT store FROM cells) s
JOIN (SELECT DISTINCT day_key FROM cells) d ON true
LEFT JOIN cells c ON c.store = s.store AND c.day_key = d.day_key
UNION ALL SELECT 'store_total', store, NULL, sum(order_count)::BIGINT FROM cells GROUP BY store
UNION ALL SELECT 'day_total', NULL, day_key, sum(order_count)::BIGINT FROM cells GROUP BY day_key
UNION ALL SELECT 'grand_total', NULL, NULL, sum(order_count)::BIGINT FROM cells
