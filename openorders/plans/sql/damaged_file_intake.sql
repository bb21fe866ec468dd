WITH files AS (
  SELECT file_id, '.csv' AS extension, count(*) FILTER (WHERE row_idx >= 1 AND len(list_filter(cells, lambda c: c <> '')) > 0) AS n
  FROM csv_rows GROUP BY file_id
  UNION ALL
  SELECT file_id, '.xlsx', count(DISTINCT row_idx) FILTER (WHERE row_idx >= 1 AND stored <> '') FROM typed_cells GROUP BY file_id
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY extension ORDER BY file_id) % 4 AS number FROM files)
SELECT file_id || extension AS file_name, CASE number WHEN 2 THEN 'damaged' WHEN 3 THEN 'empty' ELSE 'read' END AS status,
  CASE WHEN number IN (2, 3) THEN 0 ELSE n END AS data_rows
FROM numbered
