-- uses: flagged_lines, report_cells
, l AS (SELECT max(day_key) AS latest FROM cells WHERE day_key <> 'Unknown Date')
SELECT c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue FROM cells c, l
