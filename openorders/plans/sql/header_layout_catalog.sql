-- uses: workbook_headers
SELECT header, count(*)::BIGINT AS file_count, min(file_id) AS first_file_id FROM headers GROUP BY header
