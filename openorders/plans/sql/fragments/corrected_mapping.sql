-- The automatic mapping with users' corrections.
, _applying AS (
  SELECT o.file_id, o.field, o.header, h.position::INTEGER AS position
  FROM mapping_overrides o JOIN header_cells h ON h.file_id = o.file_id AND h.cell = o.header
  QUALIFY row_number() OVER (PARTITION BY o.file_id, o.field ORDER BY o.override_id DESC, h.position) = 1
),
corrected AS (
  SELECT m.file_id, m.field, coalesce(a.header, m.header) AS header, coalesce(a.position, m.position) AS position,
    CASE WHEN a.position IS NOT NULL THEN 'override' WHEN m.position IS NOT NULL THEN 'automatic' ELSE 'none' END AS source
  FROM mapping m LEFT JOIN _applying a USING (file_id, field)
)
