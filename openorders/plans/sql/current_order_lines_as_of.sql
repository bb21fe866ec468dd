-- Latest version of every order line among the exports up to a given time.
WITH v AS (
  SELECT l.*, e.exported_at FROM export_lines l JOIN export_files e USING (file_id)
  WHERE e.exported_at <= TIMESTAMP '2026-07-15'
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
    row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) AS rn
  FROM v
)
SELECT order_id, file_id, row_id, order_number, merchant_id, nickname, payment_status,
  payment_methods, ordered_date, versions::BIGINT AS versions
FROM ranked WHERE rn = 1
