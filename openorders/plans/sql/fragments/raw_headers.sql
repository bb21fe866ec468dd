-- Rows and headers of every raw file: all rows of a CSV file, a workbook's first populated sheet.
WITH
_sheet_stats AS (
  SELECT file_id, sheet_idx, max(len(cells)) AS width, count(*) FILTER (WHERE row_idx >= 1) AS data_rows
  FROM sheet_rows GROUP BY file_id, sheet_idx
),
first_sheet AS (
  SELECT file_id, min(sheet_idx) AS sheet_idx FROM _sheet_stats WHERE width > 1 AND data_rows >= 1 GROUP BY file_id
),
sheet AS (
  SELECT 'workbook' AS kind, file_id, row_idx, cells FROM sheet_rows JOIN first_sheet USING (file_id, sheet_idx)
  UNION ALL SELECT 'csv', file_id, row_idx, cells FROM csv_rows
),
headers AS (SELECT file_id, cells AS header FROM sheet WHERE row_idx = 0),
header_cells AS (
  SELECT file_id, generate_subscripts(header, 1) - 1 AS position, unnest(header) AS cell FROM headers
)
