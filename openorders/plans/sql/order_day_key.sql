-- uses: flagged_lines
SELECT row_id, day_key FROM flagged_lines
