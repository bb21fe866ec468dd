-- uses: flagged_lines
SELECT day_key,
  CASE WHEN (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL) THEN strftime(strptime(day_key, '%Y-%m-%d'), '%d-%b') ELSE day_key END AS label
FROM (SELECT DISTINCT day_key FROM flagged_lines WHERE NOT excluded)
