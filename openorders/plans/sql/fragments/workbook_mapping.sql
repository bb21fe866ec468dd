-- Report field positions per workbook header, and the account column.
, _named AS (
  SELECT file_id, position, coalesce(cell, 'Column_' || CAST(position AS VARCHAR)) AS name
  FROM header_cells
),
_normed AS (SELECT *, regexp_replace(regexp_replace(translate(translate(lower(regexp_replace(coalesce(name, ''), '^{WS}+|{WS}+$', '', 'g')), '[]', ''), '_-"''', '    '), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS norm FROM _named),
_syn(field, rank, synonym) AS (VALUES
  ('order_number', 0, 'order number'),
  ('order_number', 1, 'order no'),
  ('order_number', 2, 'order no.'),
  ('order_number', 3, 'orderno'),
  ('order_number', 4, 'document number'),
  ('order_number', 5, 'so number'),
  ('order_number', 6, 'order id'),
  ('payment_status', 0, 'payment status'),
  ('payment_status', 1, 'paymentstatus'),
  ('payment_status', 2, 'pay status'),
  ('payment_method', 0, 'payment method'),
  ('payment_method', 1, 'payment methods'),
  ('payment_method', 2, 'payment mode'),
  ('payment_method', 3, 'paymentmode'),
  ('payment_method', 4, 'paymenttype'),
  ('payment_method', 5, 'payment type'),
  ('payment_method', 6, 'pay method'),
  ('store', 0, 'nickname'),
  ('store', 1, 'seller nickname'),
  ('store', 2, 'store nickname'),
  ('store', 3, 'nickname seller'),
  ('store', 4, 'seller id'),
  ('store', 5, 'store'),
  ('store', 6, 'shop'),
  ('store', 7, 'brand'),
  ('store', 8, 'channel'),
  ('order_date', 0, 'ordered date'),
  ('order_date', 1, 'order date'),
  ('order_date', 2, 'orderdate'),
  ('order_date', 3, 'order creation date'),
  ('order_date', 4, 'created date'),
  ('order_date', 5, 'date created'),
  ('order_date', 6, 'createdtime'),
  ('order_date', 7, 'created time'),
  ('order_date', 8, 'date')
),
_cands AS (
  SELECT n.file_id, s.field, 0 AS kind, s.rank, n.position, n.name
  FROM _normed n JOIN _syn s ON n.norm = s.synonym WHERE n.norm <> ''
  UNION ALL
  SELECT n.file_id, s.field, 1 AS kind, s.rank, n.position, n.name
  FROM _normed n JOIN _syn s ON contains(n.norm, s.synonym) OR contains(s.synonym, n.norm)
  WHERE n.norm <> ''
  UNION ALL
  SELECT file_id, 'order_number', 2 AS kind, 0, position, name FROM _normed WHERE norm = '#'
),
_best AS (
  SELECT file_id, field,
    arg_min(name, kind * 100000000 + rank * 100000 + position) AS header,
    arg_min(position, kind * 100000000 + rank * 100000 + position) AS position
  FROM _cands GROUP BY file_id, field
),
mapping AS (
  SELECT h.file_id, f.field, b.header, b.position::INTEGER AS position
  FROM headers h
  CROSS JOIN (VALUES ('order_number'), ('payment_status'), ('payment_method'), ('store'), ('order_date')) f(field)
  LEFT JOIN _best b ON b.file_id = h.file_id AND b.field = f.field
),
_by_name_hits AS (
  SELECT file_id, arg_min(cell, position) AS header, min(position) AS position
  FROM header_cells
  WHERE lower(regexp_replace(cell, '^{WS}+|{WS}+$', '', 'g')) IN ('account', 'account name', 'account number', 'account_id', 'account_name', 'account_no', 'accountid', 'merchant', 'merchant_id', 'merchantid', 'seller_account', 'seller_id')
  GROUP BY file_id
),
by_name AS (
  SELECT h.file_id, n.header, n.position::INTEGER AS position
  FROM headers h LEFT JOIN _by_name_hits n USING (file_id)
),
_unnamed AS (SELECT file_id FROM by_name WHERE position IS NULL),
_data_cells AS (
  SELECT file_id, generate_subscripts(cells, 1) - 1 AS position, unnest(cells) AS cell
  FROM sheet WHERE row_idx >= 1 AND file_id IN (SELECT file_id FROM _unnamed)
),
_found AS (
  SELECT d.file_id, min(d.position) AS position
  FROM _data_cells d JOIN recipients r ON contains(upper(d.cell), upper(r.account))
  GROUP BY d.file_id
),
by_value AS (
  SELECT u.file_id, hc.cell AS header, f.position::INTEGER AS position
  FROM _unnamed u LEFT JOIN _found f USING (file_id)
  LEFT JOIN header_cells hc ON hc.file_id = u.file_id AND hc.position = f.position
),
detection AS (
  SELECT n.file_id,
    coalesce(n.position, v.position) AS position,
    CASE WHEN n.position IS NOT NULL THEN n.header ELSE v.header END AS header,
    CASE WHEN n.position IS NOT NULL THEN 'name' WHEN v.position IS NOT NULL THEN 'value' ELSE 'none' END AS found_by
  FROM by_name n LEFT JOIN by_value v USING (file_id)
)
