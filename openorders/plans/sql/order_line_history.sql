WITH v AS (
  SELECT l.*, e.exported_at, row_number() OVER (PARTITION BY order_id ORDER BY exported_at, file_id, line_no) AS k,
    row(order_number, merchant_id, nickname, payment_status, payment_methods, ordered_date) AS vals
  FROM export_lines l JOIN export_files e USING (file_id)
),
starts AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.order_id ORDER BY v.k) AS period_no,
    lead(v.k) OVER (PARTITION BY v.order_id ORDER BY v.k) AS next_k,
    lead(v.exported_at) OVER (PARTITION BY v.order_id ORDER BY v.k) AS valid_to
  FROM v LEFT JOIN v p ON p.order_id = v.order_id AND p.k = v.k - 1
  WHERE p.k IS NULL OR p.order_number IS DISTINCT FROM v.order_number OR p.merchant_id IS DISTINCT FROM v.merchant_id
    OR p.nickname IS DISTINCT FROM v.nickname OR p.payment_status IS DISTINCT FROM v.payment_status
    OR p.payment_methods IS DISTINCT FROM v.payment_methods OR p.ordered_date IS DISTINCT FROM v.ordered_date
),
sizes AS (SELECT order_id, max(k) AS last FROM v GROUP BY order_id)
SELECT order_id, period_no::BIGINT AS period_no, order_number, merchant_id, nickname, payment_status, payment_methods,
  ordered_date, exported_at AS valid_from, valid_to, (coalesce(next_k, last + 1) - k)::BIGINT AS versions
FROM starts JOIN sizes USING (order_id)
