-- Each workbook's first populated sheet, its rows, header and header cells.
WITH
_sheet_stats AS (
  SELECT file_id, sheet_idx, min(sheet_name) AS sheet_name, max(len(cells)) AS width,
         count(*) FILTER (WHERE row_idx >= 1) AS data_rows
  FROM sheet_rows GROUP BY file_id, sheet_idx
),
first_sheet AS (
  SELECT file_id, min(sheet_idx) AS sheet_idx, arg_min(sheet_name, sheet_idx) AS sheet_name
  FROM _sheet_stats WHERE width > 1 AND data_rows >= 1 GROUP BY file_id
),
sheet AS (SELECT r.* FROM sheet_rows r JOIN first_sheet f USING (file_id, sheet_idx)),
headers AS (SELECT file_id, cells AS header FROM sheet WHERE row_idx = 0),
header_cells AS (
  SELECT file_id, generate_subscripts(header, 1) - 1 AS position, unnest(header) AS cell FROM headers
)
