-- uses: flagged_lines
, acct_first AS (
  SELECT * FROM flagged_lines
  WHERE contains(upper(merchant_id), 'KXR01') AND NOT excluded
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY row_id) = 1
),
c AS (SELECT store, day_key, count(*)::BIGINT AS order_count FROM acct_first GROUP BY store, day_key),
l AS (SELECT max(day_key) AS latest FROM c WHERE day_key <> 'Unknown Date')
SELECT c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue FROM c, l
