-- What the running form holds once all runs have arrived.
-- uses: clean_history
WITH runs AS (
    SELECT horse_id, date, rank, prize,
           row_number() OVER (PARTITION BY horse_id ORDER BY date DESC, rank DESC, prize DESC)
               AS recency
    FROM clean_history
    WHERE horse_id IS NOT NULL AND date IS NOT NULL
)
SELECT horse_id, count(*) AS n_runs, max(date) AS last_date,
       avg(rank) FILTER (recency <= 3) AS rank_3races,
       avg(prize) FILTER (recency <= 3) AS prize_3races,
       avg(rank) FILTER (recency <= 5) AS rank_5races,
       avg(prize) FILTER (recency <= 5) AS prize_5races,
       avg(rank) FILTER (recency <= 10) AS rank_10races,
       avg(prize) FILTER (recency <= 10) AS prize_10races,
       avg(rank) FILTER (recency <= 1000) AS rank_1000races,
       avg(prize) FILTER (recency <= 1000) AS prize_1000races
FROM runs
GROUP BY horse_id
