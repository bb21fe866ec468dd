WITH files AS (
  SELECT file_id, count(*) AS row_count,
    list((row_idx, list_transform(cells, lambda c: coalesce(c, ''))) ORDER BY row_idx) AS content
  FROM csv_rows GROUP BY file_id
),
grouped AS (SELECT *, min(file_id) OVER (PARTITION BY content) AS first_file_id FROM files)
SELECT file_id, first_file_id, row_count FROM grouped WHERE file_id > first_file_id
