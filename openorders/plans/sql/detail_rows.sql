-- uses: flagged_lines
SELECT row_id, coalesce(order_id, '') AS order_id, coalesce(order_number, '') AS order_number,
  coalesce(merchant_id, '') AS merchant_id, coalesce(nickname, '') AS nickname,
  coalesce(order_status, '') AS order_status, coalesce(payment_status, '') AS payment_status,
  coalesce(payment_methods, '') AS payment_methods, coalesce(ordered_date, '') AS ordered_date,
  coalesce(sku, '') AS sku, coalesce(product_name, '') AS product_name,
  coalesce(quantity, '') AS quantity, coalesce(unit_price, '') AS unit_price,
  coalesce(item_status, '') AS item_status, coalesce(tracking_no, '') AS tracking_no,
  coalesce(carrier, '') AS carrier, coalesce(remark, '') AS remark
FROM flagged_lines WHERE NOT excluded
