-- uses: flagged_lines
, firsts AS (
  SELECT * FROM flagged_lines WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY file_id, order_key ORDER BY line_no) = 1
),
c AS (SELECT file_id, store, day_key, count(*)::BIGINT AS order_count FROM firsts GROUP BY ALL),
l AS (SELECT file_id, max(day_key) AS latest FROM c WHERE day_key <> 'Unknown Date' GROUP BY file_id)
SELECT c.file_id, c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue
FROM c LEFT JOIN l USING (file_id)
