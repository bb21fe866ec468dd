-- Export lines with the report's rule columns (DuckDB dialect).
-- _s: cleaned date text; _tok: its first token; _t: the text without a trailing time.
-- {WS} and {NWS} stand for the Unicode white-space class and its complement.
WITH
_l0 AS (
  SELECT *,
    regexp_replace(coalesce(ordered_date, ''), '^{WS}+|{WS}+$', '', 'g') AS _s,
    regexp_replace(regexp_replace(
      translate(translate(lower(regexp_replace(coalesce(payment_status, ''), '^{WS}+|{WS}+$', '', 'g')),
                          '[]', ''), '_-"''', '    '),
      '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS status_norm,
    regexp_replace(regexp_replace(
      translate(translate(lower(regexp_replace(coalesce(payment_methods, ''), '^{WS}+|{WS}+$', '', 'g')),
                          '[]', ''), '_-"''', '    '),
      '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS method_norm
  FROM {SRC}
),
_l1 AS (
  SELECT *,
    regexp_extract(_s, '^{NWS}+') AS _tok,
    regexp_replace(_s, '[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?( ?[AaPp][Mm])?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$', '') AS _t
  FROM _l0
),
flagged_lines AS (
  SELECT *,
    coalesce(order_number, '') AS order_key,
    coalesce(nickname, '') AS store,
    (contains(method_norm, 'cod') OR (contains(method_norm, 'cash') AND contains(method_norm, 'delivery'))) AS is_cod,
    (status_norm = 'not initiated'
      AND NOT (contains(method_norm, 'cod') OR (contains(method_norm, 'cash') AND contains(method_norm, 'delivery')))) AS excluded,
    CASE WHEN _s = '' THEN 'Unknown Date' ELSE coalesce(
      CASE WHEN regexp_full_match(_tok, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN strftime(try_strptime(_tok, '%d/%m/%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(_t, '%Y-%m-%d'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN strftime(try_strptime(_t, '%Y/%m/%d'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN strftime(try_strptime(_t, '%m/%d/%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN strftime(try_strptime(_t, '%m-%d-%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN strftime(try_strptime(_t, '%d-%m-%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN strftime(try_strptime(regexp_replace(_t, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN strftime(try_strptime(regexp_replace(_t, '/([0-9]{2})$', '/20\1'), '%d/%m/%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN strftime(try_strptime(_t, '%d-%b-%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN strftime(try_strptime(_t, '%d %b %Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN strftime(try_strptime(_t, '%d %B %Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN strftime(try_strptime(_t, '%b %d, %Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(_t, '[0-9]{8}') THEN strftime(try_strptime(_t, '%Y%m%d'), '%Y-%m-%d') END,
      _s) END AS day_key
  FROM _l1
)
