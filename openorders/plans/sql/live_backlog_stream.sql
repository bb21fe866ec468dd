-- uses: flagged_lines
, current_lines AS (
  SELECT * FROM flagged_lines JOIN export_files USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, file_id DESC, line_no DESC, row_id DESC) = 1
),
firsts AS (
  SELECT * FROM current_lines WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY row_id) = 1
),
c AS (SELECT store, day_key, count(*)::BIGINT AS order_count FROM firsts GROUP BY ALL),
l AS (SELECT max(day_key) AS latest FROM c WHERE day_key <> 'Unknown Date')
SELECT c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue FROM c, l
