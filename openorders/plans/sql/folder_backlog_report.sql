-- uses: raw_headers, workbook_mapping, corrected_mapping, raw_lines, flagged_lines
-- source: scanned_lines

, firsts AS (
  SELECT * FROM flagged_lines WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY file_id, line_no) = 1
),
c AS (SELECT store, day_key, count(*)::BIGINT AS order_count FROM firsts GROUP BY ALL),
l AS (SELECT max(day_key) AS latest FROM c WHERE day_key <> 'Unknown Date')
SELECT c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue FROM c, l
