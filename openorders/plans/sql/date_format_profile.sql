-- uses: flagged_lines
SELECT regexp_replace(regexp_replace(_s, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
  count(*)::BIGINT AS line_count, count(*) FILTER (WHERE (regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day_key, '%Y-%m-%d') IS NOT NULL))::BIGINT AS parsed_lines
FROM flagged_lines GROUP BY 1
