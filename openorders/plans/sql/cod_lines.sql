-- uses: flagged_lines
SELECT row_id, method_norm, is_cod FROM flagged_lines
