-- uses: clean_history
SELECT horse_id, count(*) AS n_runs, count(*) FILTER (rank = 1) AS n_wins,
       avg(rank) AS mean_rank, avg(prize) AS mean_prize, avg(rank_diff) AS mean_rank_diff,
       min(date) AS first_date, max(date) AS last_date
FROM clean_history
WHERE horse_id IS NOT NULL
GROUP BY horse_id
