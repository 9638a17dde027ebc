-- uses: training_population, clean_history
WITH sires AS (
    SELECT TRY_CAST(horse_id AS BIGINT) AS horse_id, TRY_CAST(sire_id AS BIGINT) AS sire_id
    FROM horse_parents
    WHERE regexp_full_match(horse_id, '[0-9]{10}') AND regexp_full_match(sire_id, '[0-9]{10}')
), sired AS (
    SELECT * FROM training_population LEFT JOIN sires USING (horse_id)
), records AS (
    SELECT asked.sire_id, asked.date,
           count(*) AS n_runs, count(*) FILTER (rank = 1) AS n_wins, avg(rank) AS mean_rank
    FROM (SELECT DISTINCT sire_id, date FROM sired) AS asked
    JOIN (FROM clean_history JOIN sires USING (horse_id)) AS run
      ON run.sire_id = asked.sire_id AND run.date < asked.date
    GROUP BY ALL
)
SELECT sired.*, coalesce(n_runs, 0) AS n_runs, coalesce(n_wins, 0) AS n_wins, mean_rank
FROM sired LEFT JOIN records USING (sire_id, date)
