-- uses: flagged_lines, report_cells
, aged AS (
  SELECT store, CASE WHEN (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) THEN date_diff('day', CAST(strptime(day_key, '%Y-%m-%d') AS DATE), DATE '2026-08-05') END AS age
  FROM first_lines
)
SELECT store, CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 2 THEN '0-2'
  WHEN age <= 7 THEN '3-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS bucket,
  count(*)::BIGINT AS order_count
FROM aged GROUP BY ALL
