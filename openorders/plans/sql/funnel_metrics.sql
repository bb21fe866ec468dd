-- uses: flagged_lines
SELECT count(*)::BIGINT AS original_lines,
  count(*) FILTER (WHERE excluded)::BIGINT AS excluded_lines,
  count(*) FILTER (WHERE NOT excluded)::BIGINT AS kept_lines,
  count(DISTINCT order_key) FILTER (WHERE NOT excluded)::BIGINT AS unique_orders
FROM flagged_lines
