-- uses: dated_runners
SELECT race_id, horse_id, date, owner_id,
       count(owner_id) OVER past_year AS n_starts,
       count(CASE WHEN rank = 1 THEN owner_id END) OVER past_year AS n_wins,
       n_wins / nullif(n_starts, 0) AS win_rate
FROM dated_runners
WINDOW past_year AS (PARTITION BY owner_id ORDER BY date
                     RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
