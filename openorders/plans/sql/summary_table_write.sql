-- uses: flagged_lines
, scoped AS (
  SELECT f.*, r.account AS scope FROM flagged_lines f JOIN recipients r ON contains(upper(coalesce(f.merchant_id, '')), upper(r.account))
  UNION ALL
  SELECT f.*, 'All Accounts' AS scope FROM flagged_lines f
),
sf AS (
  SELECT * FROM scoped WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY scope, order_key ORDER BY row_id) = 1
),
sc AS (SELECT scope, store, day_key, count(*)::BIGINT AS order_count FROM sf GROUP BY ALL)

, ax AS (SELECT DISTINCT scope, day_key FROM sc WHERE day_key <> 'Unknown Date'),
st AS (SELECT DISTINCT scope, store FROM sc),
lt AS (SELECT scope, max(day_key) AS latest FROM sc WHERE day_key <> 'Unknown Date' GROUP BY scope),
g AS (
  SELECT st.scope, 'cell' AS level, st.store, a.day_key, coalesce(c.order_count, 0)::BIGINT AS order_count
  FROM st JOIN ax a ON true AND a.scope = st.scope
  LEFT JOIN sc c ON c.scope = st.scope AND c.store = st.store AND c.day_key = a.day_key
  UNION ALL
  SELECT scope, 'store_total', store, NULL, sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT FROM sc GROUP BY scope, store
  UNION ALL
  SELECT scope, 'day_total', NULL, day_key, sum(order_count)::BIGINT FROM sc WHERE day_key <> 'Unknown Date' GROUP BY scope, day_key
  UNION ALL
  SELECT scope, 'grand_total', NULL, NULL, sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT FROM sc GROUP BY scope
)
SELECT g.scope, g.level, g.store, g.day_key, g.order_count,
  (g.level = 'cell' AND g.order_count > 0 AND coalesce(g.day_key < lt.latest, false)) AS overdue
FROM g LEFT JOIN lt ON lt.scope = g.scope
