-- The typed finishers, each with the raw line it came from.
WITH cells AS (
    SELECT line_id, sex_age, race_id, horse_id, jockey_id, trainer_id, owner_id,
           finish, horse_no, bracket, win_odds, popularity, impost,
           substr(sex_age, 2) AS age,
           regexp_extract(body_weight, '[0-9]+') AS weight,
           regexp_extract(body_weight, '(?s)\((.*)\)', 1) AS weight_diff
    FROM race_results
), numbers AS (
    SELECT line_id, sex_age,
           regexp_extract(replace(COLUMNS(* EXCLUDE (line_id, sex_age)), ',', ''),
                          '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
    FROM cells
)
SELECT line_id,
       TRY_CAST(split_part(race_id, '.', 1) AS BIGINT) AS race_id,
       TRY_CAST(split_part(horse_id, '.', 1) AS BIGINT) AS horse_id,
       TRY_CAST(split_part(jockey_id, '.', 1) AS BIGINT) AS jockey_id,
       TRY_CAST(split_part(trainer_id, '.', 1) AS BIGINT) AS trainer_id,
       TRY_CAST(split_part(owner_id, '.', 1) AS BIGINT) AS owner_id,
       TRY_CAST(split_part(finish, '.', 1) AS INTEGER) AS rank,
       TRY_CAST(split_part(horse_no, '.', 1) AS INTEGER) AS umaban,
       TRY_CAST(split_part(bracket, '.', 1) AS INTEGER) AS wakuban,
       TRY_CAST(win_odds AS DOUBLE) AS tansho_odds,
       TRY_CAST(split_part(popularity, '.', 1) AS INTEGER) AS popularity,
       TRY_CAST(impost AS DOUBLE) AS impost,
       (SELECT code FROM code_labels
        WHERE dict_name = 'sex' AND label_text = substr(sex_age, 1, 1)) AS sex,
       TRY_CAST(split_part(age, '.', 1) AS INTEGER) AS age,
       TRY_CAST(split_part(weight, '.', 1) AS INTEGER) AS weight,
       TRY_CAST(weight_diff AS DOUBLE) AS weight_diff
FROM numbers
WHERE rank IS NOT NULL
