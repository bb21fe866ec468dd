-- uses: flagged_lines
, first_pending AS (
  SELECT * FROM flagged_lines WHERE NOT (status_norm = 'pending' AND NOT is_cod)
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY row_id) = 1
)
SELECT store, day_key, count(*)::BIGINT AS order_count FROM first_pending GROUP BY store, day_key
