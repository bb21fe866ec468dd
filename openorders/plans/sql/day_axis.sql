-- uses: flagged_lines, report_cells
SELECT day_key, day_key = max(day_key) OVER () AS is_latest
FROM (SELECT DISTINCT day_key FROM cells WHERE day_key <> 'Unknown Date')
