-- Lines repeated exactly within one export file.
SELECT file_id, min(row_id) AS first_row_id, count(*)::BIGINT AS copies
FROM export_lines GROUP BY file_id, order_id, order_number, merchant_id, nickname, order_status, payment_status, payment_methods, ordered_date, sku, product_name, quantity, unit_price, item_status, tracking_no, carrier, remark HAVING count(*) >= 2
