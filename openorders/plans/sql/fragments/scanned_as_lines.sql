-- Conformed lines under the CSV export column names.
, scanned_lines AS (
  SELECT file_id, line_no, order_number, payment_status, payment_method AS payment_methods,
    store AS nickname, order_date_raw AS ordered_date, account AS merchant_id
  FROM scanned
)
