-- uses: dated_runners, last_n_form
SELECT race_id, horse_id, date, * EXCLUDE (race_id, horse_id, date, line_id)
FROM dated_runners LEFT JOIN last_n_form USING (race_id, horse_id, date)
