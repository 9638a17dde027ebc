-- uses: training_population, clean_history
WITH pairs AS (
    SELECT asked.horse_id, asked.date, rank, prize,
           row_number() OVER (PARTITION BY asked.horse_id, asked.date
                              ORDER BY run.date DESC, rank DESC, prize DESC) AS recency
    FROM (SELECT DISTINCT horse_id, date FROM training_population) AS asked
    JOIN clean_history AS run ON run.horse_id = asked.horse_id AND run.date < asked.date
)
SELECT race_id, horse_id, date,
       avg(rank) FILTER (recency <= 3) AS rank_3races,
       avg(prize) FILTER (recency <= 3) AS prize_3races,
       avg(rank) FILTER (recency <= 5) AS rank_5races,
       avg(prize) FILTER (recency <= 5) AS prize_5races,
       avg(rank) FILTER (recency <= 10) AS rank_10races,
       avg(prize) FILTER (recency <= 10) AS prize_10races,
       avg(rank) FILTER (recency <= 1000) AS rank_1000races,
       avg(prize) FILTER (recency <= 1000) AS prize_1000races
FROM training_population JOIN pairs USING (horse_id, date)
WHERE recency <= 1000
GROUP BY race_id, horse_id, date
