-- Lines of all fully mapped raw files under the CSV export column names.
, _where AS (
  SELECT file_id, map_from_entries(list((field, position))) AS place FROM corrected
  GROUP BY file_id HAVING count(position) = 5
),
_values AS (
  SELECT kind, file_id, row_idx, list_transform(['order_number', 'payment_status', 'payment_method', 'store', 'order_date'],
    lambda f: coalesce(cells[place[f] + 1], '')) AS v
  FROM sheet JOIN _where USING (file_id)
  WHERE row_idx >= 1 AND (kind = 'csv' OR len(list_filter(cells, lambda c: c <> '')) > 0)
),
_read AS (
  SELECT file_id, row_idx, CASE WHEN kind = 'workbook' THEN list_transform(v, lambda c: regexp_replace(c, '^{WS}+|{WS}+$', '', 'g'))
    ELSE list_transform(v, lambda c: CASE WHEN c IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
      '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN '' ELSE c END) END AS v
  FROM _values
),
scanned_lines AS (
  SELECT file_id, row_idx AS line_no, v[1] AS order_number, v[2] AS payment_status, v[3] AS payment_methods,
    v[4] AS nickname, v[5] AS ordered_date, '' AS merchant_id
  FROM _read
)
