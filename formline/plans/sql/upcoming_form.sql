-- uses: prior_history_pairs
SELECT date, race_id, horse_id,
       avg(rank) FILTER (recency <= 3) AS rank_3races,
       avg(prize) FILTER (recency <= 3) AS prize_3races,
       avg(rank) FILTER (recency <= 5) AS rank_5races,
       avg(prize) FILTER (recency <= 5) AS prize_5races,
       avg(rank) FILTER (recency <= 10) AS rank_10races,
       avg(prize) FILTER (recency <= 10) AS prize_10races,
       avg(rank) FILTER (recency <= 1000) AS rank_1000races,
       avg(prize) FILTER (recency <= 1000) AS prize_1000races
FROM prior_history_pairs
GROUP BY date, race_id, horse_id
