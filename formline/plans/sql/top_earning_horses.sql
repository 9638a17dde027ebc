-- uses: clean_history
SELECT CAST(row_number() OVER (ORDER BY total_prize DESC, horse_id) AS INTEGER) AS position, *
FROM (SELECT horse_id, round(sum(prize), 4) AS total_prize, count(*) AS n_runs
      FROM clean_history
      WHERE horse_id IS NOT NULL
      GROUP BY horse_id)
QUALIFY position <= 100
