-- uses: flagged_lines
, scoped AS (
  SELECT f.*, r.account FROM flagged_lines f JOIN recipients r ON contains(upper(coalesce(f.merchant_id, '')), upper(r.account))
),
firsts AS (
  SELECT * FROM scoped WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY account, order_key ORDER BY row_id) = 1
),
c AS (SELECT account, store, day_key, count(*)::BIGINT AS order_count FROM firsts GROUP BY ALL),
l AS (SELECT account, max(day_key) AS latest FROM c WHERE day_key <> 'Unknown Date' GROUP BY account)
SELECT c.account, c.store, c.day_key, c.order_count, (c.day_key <> 'Unknown Date' AND coalesce(c.day_key < l.latest, false)) AS overdue
FROM c LEFT JOIN l USING (account)
