-- The typed finishes of both history tables.
WITH numbers AS (
    SELECT origin, scraped_at, weather AS sky, distance, going, race_name,
           regexp_extract(replace(run_date, '/', '-'), '^[0-9]{4}(-[0-9]{1,2}){2}$') AS day,
           regexp_extract(
               replace(COLUMNS(['horse_id', 'finish', 'prize', 'margin', 'field_size']), ',', ''),
               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
    FROM (SELECT 'base' AS origin, * FROM horse_runs
          UNION ALL BY NAME
          SELECT 'refresh' AS origin, * FROM horse_runs_refresh)
)
SELECT TRY_CAST(split_part(horse_id, '.', 1) AS BIGINT) AS horse_id,
       TRY_CAST(day AS DATE) AS date,
       TRY_CAST(split_part(finish, '.', 1) AS INTEGER) AS rank,
       coalesce(TRY_CAST(prize AS DOUBLE), 0) AS prize,
       CASE WHEN margin LIKE '-%' THEN 0 ELSE TRY_CAST(margin AS DOUBLE) END AS rank_diff,
       (SELECT code FROM code_labels
        WHERE dict_name = 'weather' AND label_text = sky) AS weather,
       (SELECT code FROM code_labels
        WHERE dict_name = 'race_type' AND label_text = substr(distance, 1, 1)) AS race_type,
       TRY_CAST(regexp_extract(distance, '[0-9]+') AS INTEGER) AS course_len,
       (SELECT code FROM code_labels
        WHERE dict_name = 'ground_state' AND label_text = going) AS ground_state,
       (SELECT code FROM code_labels
        WHERE dict_name = 'race_class' AND contains(race_name, label_text)
        ORDER BY strpos(race_name, label_text), entry_no LIMIT 1) AS race_class,
       TRY_CAST(split_part(field_size, '.', 1) AS INTEGER) AS n_horses,
       origin,
       scraped_at
FROM numbers
WHERE rank IS NOT NULL
