-- uses: flagged_lines
, scoped AS (
  SELECT f.*, upper(r.account) AS scope FROM flagged_lines f JOIN recipients r ON contains(upper(coalesce(f.merchant_id, '')), upper(r.account))
  UNION ALL
  SELECT f.*, 'ALL' AS scope FROM flagged_lines f
)
SELECT file_id, scope, count(*)::BIGINT AS original_lines,
  count(*) FILTER (WHERE excluded)::BIGINT AS excluded_lines,
  count(*) FILTER (WHERE NOT excluded)::BIGINT AS kept_lines,
  count(DISTINCT order_key) FILTER (WHERE NOT excluded)::BIGINT AS unique_orders
FROM scoped GROUP BY file_id, scope
