-- uses: flagged_lines
SELECT method_norm, count(*)::BIGINT AS line_count,
  (count(DISTINCT payment_methods) + max(CASE WHEN payment_methods IS NULL THEN 1 ELSE 0 END))::BIGINT AS raw_variants,
  bool_or(is_cod) AS is_cod
FROM flagged_lines GROUP BY method_norm
