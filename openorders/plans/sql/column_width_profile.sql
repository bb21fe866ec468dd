-- uses: flagged_lines
, kept AS (SELECT * FROM flagged_lines WHERE NOT excluded)
SELECT 'order_id' AS column_name, 1 AS position, least(greatest(length('order_id'), coalesce(max(length(coalesce(order_id, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'order_number' AS column_name, 2 AS position, least(greatest(length('order_number'), coalesce(max(length(coalesce(order_number, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'merchant_id' AS column_name, 3 AS position, least(greatest(length('merchant_id'), coalesce(max(length(coalesce(merchant_id, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'nickname' AS column_name, 4 AS position, least(greatest(length('nickname'), coalesce(max(length(coalesce(nickname, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'order_status' AS column_name, 5 AS position, least(greatest(length('order_status'), coalesce(max(length(coalesce(order_status, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'payment_status' AS column_name, 6 AS position, least(greatest(length('payment_status'), coalesce(max(length(coalesce(payment_status, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'payment_methods' AS column_name, 7 AS position, least(greatest(length('payment_methods'), coalesce(max(length(coalesce(payment_methods, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'ordered_date' AS column_name, 8 AS position, least(greatest(length('ordered_date'), coalesce(max(length(coalesce(ordered_date, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'sku' AS column_name, 9 AS position, least(greatest(length('sku'), coalesce(max(length(coalesce(sku, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'product_name' AS column_name, 10 AS position, least(greatest(length('product_name'), coalesce(max(length(coalesce(product_name, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'quantity' AS column_name, 11 AS position, least(greatest(length('quantity'), coalesce(max(length(coalesce(quantity, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'unit_price' AS column_name, 12 AS position, least(greatest(length('unit_price'), coalesce(max(length(coalesce(unit_price, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'item_status' AS column_name, 13 AS position, least(greatest(length('item_status'), coalesce(max(length(coalesce(item_status, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'tracking_no' AS column_name, 14 AS position, least(greatest(length('tracking_no'), coalesce(max(length(coalesce(tracking_no, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'carrier' AS column_name, 15 AS position, least(greatest(length('carrier'), coalesce(max(length(coalesce(carrier, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
UNION ALL SELECT 'remark' AS column_name, 16 AS position, least(greatest(length('remark'), coalesce(max(length(coalesce(remark, ''))), 0)) + 4, 40)::INTEGER AS width FROM kept
