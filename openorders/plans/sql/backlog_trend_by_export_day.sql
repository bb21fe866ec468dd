-- uses: flagged_lines
, scoped AS (
  SELECT f.*, upper(r.account) AS scope FROM flagged_lines f JOIN recipients r ON contains(upper(coalesce(f.merchant_id, '')), upper(r.account))
  UNION ALL
  SELECT f.*, 'ALL' AS scope FROM flagged_lines f
)
SELECT CAST(e.exported_at AS DATE) AS export_day, s.scope,
  count(DISTINCT s.order_key) FILTER (WHERE NOT s.excluded)::BIGINT AS unique_orders,
  count(*) FILTER (WHERE NOT s.excluded)::BIGINT AS kept_lines
FROM scoped s JOIN export_files e USING (file_id) GROUP BY ALL
