-- uses: flagged_lines
SELECT day_key AS value, count(*)::BIGINT AS line_count, min(row_id) AS first_row_id
FROM flagged_lines WHERE day_key <> 'Unknown Date' AND NOT (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) GROUP BY day_key
