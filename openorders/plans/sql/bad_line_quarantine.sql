-- uses: flagged_lines
, acct AS (
  SELECT f.row_id, bool_or(contains(upper(coalesce(f.merchant_id, '')), upper(r.account))) AS has_account
  FROM flagged_lines f LEFT JOIN recipients r ON true GROUP BY f.row_id
),
r AS (
  SELECT f.row_id, f.file_id, list_filter([
    CASE WHEN regexp_replace(coalesce(order_number, ''), '^{WS}+|{WS}+$', '', 'g') = '' THEN 'blank_order_number' END,
    CASE WHEN regexp_replace(coalesce(nickname, ''), '^{WS}+|{WS}+$', '', 'g') = '' THEN 'blank_store' END,
    CASE WHEN NOT coalesce(a.has_account, false) THEN 'no_account' END,
    CASE WHEN day_key = 'Unknown Date' THEN 'unknown_date' END,
    CASE WHEN day_key <> 'Unknown Date' AND NOT (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) THEN 'unparsed_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM flagged_lines f JOIN acct a USING (row_id)
)
SELECT row_id, file_id, reasons FROM r WHERE len(reasons) > 0
