-- uses: workbook_headers
, kinds AS (
  SELECT file_id, declared_rows,
    CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv' WHEN lower(file_name) LIKE '%.xls' THEN 'unreadable'
         ELSE 'workbook' END AS kind
  FROM export_files
),
csv_counts AS (SELECT file_id, count(*) AS n FROM export_lines GROUP BY file_id),
book_counts AS (SELECT file_id, count(*) AS n FROM sheet WHERE row_idx >= 1 GROUP BY file_id),
counted AS (
  SELECT k.file_id, k.kind, k.declared_rows,
    (CASE WHEN k.kind = 'csv' THEN coalesce(c.n, 0) WHEN k.kind = 'workbook' THEN coalesce(b.n, 0) ELSE 0 END)::BIGINT AS actual_rows
  FROM kinds k LEFT JOIN csv_counts c USING (file_id) LEFT JOIN book_counts b USING (file_id)
)
SELECT file_id, kind, declared_rows, actual_rows,
  CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows = actual_rows THEN 'match' ELSE 'mismatch' END AS status
FROM counted
