-- uses: dated_runners
WITH rides AS (
    SELECT role, person, date, race_id, horse_id, rank
    FROM dated_runners UNPIVOT (person FOR role IN (jockey_id, trainer_id))
), at_day_end AS (
    SELECT role, person, date,
           avg(rank) OVER (career ROWS 9 PRECEDING) AS last_10,
           avg(rank) OVER (career ROWS 999 PRECEDING) AS last_1000
    FROM rides
    WINDOW career AS (PARTITION BY role, person ORDER BY date, race_id, horse_id)
    QUALIFY lead(date) OVER career IS DISTINCT FROM date
)
SELECT race_id, horse_id, runner.date,
       jockey.last_10 AS jockey_rank_10races, jockey.last_1000 AS jockey_rank_1000races,
       trainer.last_10 AS trainer_rank_10races, trainer.last_1000 AS trainer_rank_1000races
FROM dated_runners AS runner
ASOF LEFT JOIN (FROM at_day_end WHERE role = 'jockey_id') AS jockey
    ON jockey.person = jockey_id AND jockey.date < runner.date
ASOF LEFT JOIN (FROM at_day_end WHERE role = 'trainer_id') AS trainer
    ON trainer.person = trainer_id AND trainer.date < runner.date
