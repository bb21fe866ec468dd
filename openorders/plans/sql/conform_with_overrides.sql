-- uses: raw_headers, workbook_mapping, corrected_mapping
SELECT * FROM corrected
