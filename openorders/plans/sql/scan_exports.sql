-- uses: workbook_headers, workbook_mapping, scanned_exports
SELECT file_id, line_no, order_number, payment_status, payment_method, store, order_date_raw, account FROM scanned
