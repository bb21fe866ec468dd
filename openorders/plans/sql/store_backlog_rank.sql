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
, ps AS (
  SELECT account, store, sum(order_count) FILTER (WHERE day_key <> 'Unknown Date')::BIGINT AS dated_orders
  FROM c GROUP BY account, store
),
rk AS (
  SELECT account, row_number() OVER (PARTITION BY account ORDER BY dated_orders DESC, store)::INTEGER AS rank, store, dated_orders
  FROM ps WHERE dated_orders > 0
)
SELECT account, rank, store, dated_orders FROM rk WHERE rank <= 5
