-- uses: workbook_headers, workbook_mapping
SELECT file_id, header, position FROM by_name
