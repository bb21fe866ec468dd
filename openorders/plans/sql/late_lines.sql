-- uses: flagged_lines
SELECT f.row_id, f.file_id, f.day_key, CAST(e.exported_at AS DATE) AS export_day,
  date_diff('day', CAST(strptime(f.day_key, '%Y-%m-%d') AS DATE), CAST(e.exported_at AS DATE))::INTEGER AS days_late
FROM flagged_lines f JOIN export_files e USING (file_id)
WHERE (regexp_full_match(f.day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f.day_key, '%Y-%m-%d') IS NOT NULL)
  AND date_diff('day', CAST(strptime(f.day_key, '%Y-%m-%d') AS DATE), CAST(e.exported_at AS DATE)) > 14
