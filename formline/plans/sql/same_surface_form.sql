-- uses: dated_runners, clean_history
WITH pairs AS (
    SELECT asked.*, rank, prize,
           row_number() OVER (PARTITION BY asked.horse_id, asked.race_type, asked.date
                              ORDER BY run.date DESC, rank DESC, prize DESC) AS recency
    FROM (SELECT DISTINCT horse_id, race_type, date FROM dated_runners) AS asked
    JOIN clean_history AS run
      ON run.horse_id = asked.horse_id AND run.race_type = asked.race_type
     AND run.date < asked.date
), form AS (
    SELECT horse_id, race_type, date, count(*) AS n_runs,
           avg(rank) FILTER (recency <= 5) AS rank_5races,
           avg(prize) FILTER (recency <= 5) AS prize_5races
    FROM pairs
    GROUP BY horse_id, race_type, date
)
SELECT race_id, horse_id, date, race_type, coalesce(n_runs, 0) AS n_runs, rank_5races, prize_5races
FROM dated_runners LEFT JOIN form USING (horse_id, race_type, date)
