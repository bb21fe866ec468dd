-- uses: flagged_lines
SELECT row_id, order_number, merchant_id, nickname, payment_status, payment_methods, ordered_date
FROM flagged_lines WHERE NOT excluded
