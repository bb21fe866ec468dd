-- uses: workbook_headers, workbook_mapping
SELECT file_id, field, header, position FROM mapping
