-- uses: result_lines
SELECT row_number() OVER (ORDER BY race_id NULLS LAST, umaban NULLS LAST, horse_id NULLS LAST,
                                   line_id) AS position,
       line_id, race_id, umaban, horse_id, rank
FROM result_lines
