-- uses: workbook_headers
SELECT file_id, sheet_idx, sheet_name FROM first_sheet
