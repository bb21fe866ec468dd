-- uses: flagged_lines
SELECT row_id,
  (regexp_matches(method_norm, '(^|[^\p{L}\p{Nd}])cod([^\p{L}\p{Nd}]|$)')
   OR (regexp_matches(method_norm, '(^|[^\p{L}\p{Nd}])cash([^\p{L}\p{Nd}]|$)')
       AND regexp_matches(method_norm, '(^|[^\p{L}\p{Nd}])delivery([^\p{L}\p{Nd}]|$)'))) AS is_cod
FROM flagged_lines
