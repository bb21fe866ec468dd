-- Cleaned payment, date and store text of every line.
SELECT row_id,
  regexp_replace(coalesce(payment_status, ''), '^{WS}+|{WS}+$', '', 'g') AS status_clean,
  regexp_replace(coalesce(payment_methods, ''), '^{WS}+|{WS}+$', '', 'g') AS method_clean,
  regexp_replace(coalesce(ordered_date, ''), '^{WS}+|{WS}+$', '', 'g') AS date_clean,
  regexp_replace(coalesce(nickname, ''), '^{WS}+|{WS}+$', '', 'g') AS store_clean
FROM export_lines
