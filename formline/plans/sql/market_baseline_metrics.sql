-- uses: time_split, runners
WITH priced AS (
    SELECT split, target = 1 AS won,
           (1 / tansho_odds) / sum(1 / tansho_odds) OVER (PARTITION BY race_id) AS p,
           tansho_odds = min(tansho_odds) OVER (PARTITION BY race_id) AS picked
    FROM time_split JOIN runners USING (race_id, horse_id)
    WHERE tansho_odds > 0
)
SELECT split, count(*) AS n_rows,
       avg(-ln(greatest(CASE WHEN won THEN p ELSE 1 - p END, 1e-15))) AS log_loss,
       count(*) FILTER (picked AND won) AS true_pos,
       count(*) FILTER (picked AND NOT won) AS false_pos,
       count(*) FILTER (NOT picked AND won) AS false_neg,
       count(*) FILTER (NOT picked AND NOT won) AS true_neg,
       (true_pos + true_neg) / n_rows AS accuracy
FROM priced
GROUP BY split
