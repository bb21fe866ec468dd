-- uses: flagged_lines
SELECT row_id, status_norm, method_norm FROM flagged_lines
