-- One finisher per race and horse.
-- uses: result_lines
SELECT * FROM result_lines
WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY race_id, horse_id)
