-- uses: dated_runners, clean_history
WITH latest AS (
    SELECT horse_id, max(date) AS last_date FROM clean_history GROUP BY horse_id
)
SELECT race_id, horse_id, date, runner.rank, count(run.rank) AS n_same_day,
       CASE WHEN bool_or(run.rank = runner.rank) THEN 'matched'
            WHEN n_same_day > 0 THEN 'rank_differs'
            WHEN last_date IS NULL THEN 'horse_missing'
            WHEN last_date < date THEN 'history_stale'
            ELSE 'run_missing' END AS status
FROM dated_runners AS runner
LEFT JOIN clean_history AS run USING (horse_id, date)
LEFT JOIN latest USING (horse_id)
GROUP BY race_id, horse_id, date, runner.rank, last_date
