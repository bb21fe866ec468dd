-- uses: flagged_lines
, kept AS (SELECT * FROM flagged_lines WHERE NOT excluded)
SELECT order_key AS order_number,
  count(DISTINCT store)::BIGINT AS store_count,
  count(DISTINCT day_key)::BIGINT AS day_count,
  arg_min(store, row_id) AS first_store,
  arg_min(day_key, row_id) AS first_day_key
FROM kept GROUP BY order_key
HAVING count(DISTINCT store) > 1 OR count(DISTINCT day_key) > 1
