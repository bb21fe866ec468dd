-- Distinct raw order numbers that fold to the same value.
WITH f AS (
  SELECT order_number, CASE WHEN ltrim(upper(regexp_replace(coalesce(order_number, ')coalesce(order_number, '), '^{WS}+|{WS}+$', '', 'g')), '0') = '' THEN '0' ELSE ltrim(upper(regexp_replace(coalesce(order_number, ')coalesce(order_number, '), '^{WS}+|{WS}+$', '', 'g')), '0') END AS folded
  FROM export_lines WHERE regexp_replace(coalesce(order_number, ''), '^{WS}+|{WS}+$', '', 'g') <> ''
)
SELECT folded, list_sort(list(DISTINCT order_number)) AS raw_values, count(*)::BIGINT AS line_count
FROM f GROUP BY folded HAVING count(DISTINCT order_number) >= 2
