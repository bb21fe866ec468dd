-- uses: flagged_lines
, q AS (SELECT *, regexp_replace(regexp_replace(translate(translate(lower(regexp_replace(coalesce(payment_status, ''), '^{WS}+|{WS}+$', '', 'g')), '[]', ''), '_-', '  '), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS status_q, regexp_replace(regexp_replace(translate(translate(lower(regexp_replace(coalesce(payment_methods, ''), '^{WS}+|{WS}+$', '', 'g')), '[]', ''), '_-', '  '), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS method_q FROM flagged_lines),
q_first AS (
  SELECT * FROM q
  WHERE NOT (status_q = 'not initiated' AND NOT (contains(method_q, 'cod') OR (contains(method_q, 'cash') AND contains(method_q, 'delivery'))))
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY row_id) = 1
),
qc AS (SELECT store, day_key, count(*)::BIGINT AS order_count FROM q_first GROUP BY store, day_key)

, ax AS (SELECT DISTINCT day_key FROM qc WHERE day_key <> 'Unknown Date'),
st AS (SELECT DISTINCT store FROM qc),
lt AS (SELECT max(day_key) AS latest FROM qc WHERE day_key <> 'Unknown Date' ),
g AS (
  SELECT 'cell' AS level, st.store, a.day_key, coalesce(c.order_count, 0)::BIGINT AS order_count
  FROM st JOIN ax a ON true
  LEFT JOIN qc c ON c.store = st.store AND c.day_key = a.day_key
  UNION ALL
  SELECT 'store_total', store, NULL, sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT FROM qc GROUP BY store
  UNION ALL
  SELECT 'day_total', NULL, day_key, sum(order_count)::BIGINT FROM qc WHERE day_key <> 'Unknown Date' GROUP BY day_key
  UNION ALL
  SELECT 'grand_total', NULL, NULL, sum(CASE WHEN day_key <> 'Unknown Date' THEN order_count ELSE 0 END)::BIGINT FROM qc 
)
SELECT g.level, g.store, g.day_key, g.order_count,
  (g.level = 'cell' AND g.order_count > 0 AND coalesce(g.day_key < lt.latest, false)) AS overdue
FROM g CROSS JOIN lt
