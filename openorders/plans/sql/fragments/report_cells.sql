-- First kept line per raw order key, and unique orders per store and day key.
, first_lines AS (
  SELECT * FROM flagged_lines WHERE NOT excluded
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY row_id) = 1
),
cells AS (
  SELECT store, day_key, count(*)::BIGINT AS order_count FROM first_lines GROUP BY store, day_key
)
