-- uses: result_lines
SELECT * EXCLUDE (line_id) FROM result_lines
