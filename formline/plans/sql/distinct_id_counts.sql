WITH ids AS (
    SELECT column_name,
           TRY_CAST(regexp_extract(replace(cell, ',', ''),
                                   '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id
    FROM race_results
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (race_id, horse_id, jockey_id, trainer_id, owner_id))
)
SELECT column_name, count(DISTINCT id) AS n_distinct, count(*) FILTER (id IS NULL) AS n_missing
FROM ids
GROUP BY column_name
