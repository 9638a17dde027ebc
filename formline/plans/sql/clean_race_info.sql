WITH parts AS (
    SELECT race_id, title, info2,
           regexp_extract(info1, '''([^'']*)''', 1) AS course,
           regexp_extract(info1, '天候:([\p{L}\p{N}_]+)', 1) AS sky,
           regexp_extract(info1, '(?:芝|ダート|障害):([\p{L}\p{N}_]+)', 1) AS going,
           regexp_extract(regexp_extract(info2, '''([^'']*)''', 1),
                          '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$') AS day
    FROM race_headers
    WHERE regexp_full_match(race_id, '[0-9]{12}')
)
SELECT TRY_CAST(race_id AS BIGINT) AS race_id,
       CAST(try_strptime(day, '%Y年%m月%d日') AS DATE) AS date,
       (SELECT code FROM code_labels
        WHERE dict_name = 'race_type' AND label_text = substr(course, 1, 1)) AS race_type,
       (SELECT code FROM code_labels
        WHERE dict_name = 'around' AND label_text = substr(course, 2, 1)) AS around,
       TRY_CAST(regexp_extract(course, '[0-9]+') AS INTEGER) AS course_len,
       (SELECT code FROM code_labels
        WHERE dict_name = 'weather' AND label_text = sky) AS weather,
       (SELECT code FROM code_labels
        WHERE dict_name = 'ground_state' AND label_text = going) AS ground_state,
       coalesce(
           (SELECT code FROM code_labels
            WHERE dict_name = 'race_class' AND contains(title, label_text)
            ORDER BY strpos(title, label_text), entry_no LIMIT 1),
           (SELECT code FROM code_labels
            WHERE dict_name = 'race_class' AND contains(info2, label_text)
            ORDER BY strpos(info2, label_text), entry_no LIMIT 1)) AS race_class,
       TRY_CAST(substr(parts.race_id, 5, 2) AS INTEGER) AS place
FROM parts
