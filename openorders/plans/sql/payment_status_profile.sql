-- uses: flagged_lines
SELECT status_norm, count(*)::BIGINT AS line_count,
  (count(DISTINCT payment_status) + max(CASE WHEN payment_status IS NULL THEN 1 ELSE 0 END))::BIGINT AS raw_variants,
  status_norm = 'not initiated' AS is_unpaid
FROM flagged_lines GROUP BY status_norm
