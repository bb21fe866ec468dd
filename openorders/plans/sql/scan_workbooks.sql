-- First sheet of every workbook as header-named, trimmed cells.
WITH
books AS (SELECT file_id FROM export_files WHERE NOT lower(file_name) LIKE '%.csv'),
s0 AS (SELECT * FROM sheet_rows WHERE sheet_idx = 0 AND file_id IN (SELECT file_id FROM books)),
head AS (SELECT file_id, cells AS header FROM s0 WHERE row_idx = 0),
data AS (SELECT * FROM s0 WHERE row_idx >= 1),
width AS (SELECT file_id, max(len(cells)) AS w FROM data GROUP BY file_id),
cols AS (
  SELECT h.file_id, h.header, unnest(range(greatest(len(h.header), w.w))) AS pos
  FROM head h JOIN width w USING (file_id)
),
names AS (
  SELECT file_id,
    CASE WHEN header[pos + 1] IS NULL THEN 'Column_' || CAST(pos AS VARCHAR)
         ELSE regexp_replace(header[pos + 1], '^{WS}+|{WS}+$', '', 'g') END AS column_name,
    max(pos) AS pos
  FROM cols GROUP BY ALL
)
SELECT d.file_id, d.row_idx, n.column_name, coalesce(regexp_replace(d.cells[n.pos + 1], '^{WS}+|{WS}+$', '', 'g'), '') AS value
FROM data d JOIN names n USING (file_id)
