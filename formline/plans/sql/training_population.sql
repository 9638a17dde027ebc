-- uses: dated_runners
SELECT race_id, horse_id, date FROM dated_runners
