-- uses: flagged_lines, report_cells
SELECT s.store, d.day_key, coalesce(c.order_count, 0)::BIGINT AS order_count
FROM (SELECT DISTINCT store FROM cells) s
JOIN (SELECT DISTINCT day_key FROM cells) d ON true
LEFT JOIN cells c ON c.store = s.store AND c.day_key = d.day_key
