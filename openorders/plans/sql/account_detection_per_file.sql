-- uses: workbook_headers, workbook_mapping
SELECT file_id, position, header, found_by FROM detection
