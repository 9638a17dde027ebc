-- uses: runners
WITH RECURSIVE meetings AS MATERIALIZED (
    SELECT race_id, own.horse_id, rival.horse_id AS rival_id,
           CASE WHEN rival.rank > own.rank THEN 1e0 WHEN rival.rank = own.rank THEN 0.5 ELSE 0 END
               AS points
    FROM runners AS own JOIN runners AS rival USING (race_id)
    WHERE own.horse_id <> rival.horse_id
), ratings AS (
    SELECT DISTINCT horse_id, CAST(0 AS BIGINT) AS n_races, 1500e0 AS rating, 0 AS iteration
    FROM meetings
    UNION ALL
    SELECT horse_id, count(*), (1500 + sum(performance)) / (count(*) + 1), iteration + 1
    FROM (SELECT meetings.horse_id, iteration,
                 avg(rating) + 400 * (avg(points) - 0.5) AS performance
          FROM meetings JOIN ratings ON ratings.horse_id = rival_id
          WHERE iteration < 10
          GROUP BY race_id, meetings.horse_id, iteration)
    GROUP BY horse_id, iteration
)
SELECT horse_id, n_races, rating FROM ratings WHERE iteration = 10
