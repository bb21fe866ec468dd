-- Store names that fold to the same value.
WITH f AS (
  SELECT nickname, regexp_replace(lower(regexp_replace(coalesce(nickname, ''), '^{WS}+|{WS}+$', '', 'g')), '({WS}|_)+', '_', 'g') AS folded
  FROM export_lines WHERE regexp_replace(coalesce(nickname, ''), '^{WS}+|{WS}+$', '', 'g') <> ''
)
SELECT folded, list_sort(list(DISTINCT nickname)) AS raw_values, count(*)::BIGINT AS line_count
FROM f GROUP BY folded HAVING count(DISTINCT nickname) >= 2
