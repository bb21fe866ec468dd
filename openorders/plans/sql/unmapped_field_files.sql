-- uses: workbook_headers, workbook_mapping
SELECT file_id, list_sort(list(field)) AS missing_fields FROM mapping WHERE position IS NULL GROUP BY file_id
