WITH texts AS (
    SELECT race_id, coalesce(info1, '') AS one, coalesce(info2, '') AS two FROM race_headers
), parts AS (
    SELECT *,
           regexp_extract(one, '[\p{L}\p{N}_][0-9]+m') AS course,
           regexp_extract(two, '[0-9]+歳(?:以上)?[\s\p{Z}]*([^\s\p{Z}]+)', 1) AS stretch,
           regexp_extract(two, '[0-9]+回[\p{L}\p{N}_]+') AS meeting
    FROM texts
)
SELECT race_id,
       regexp_extract(two, '[0-9]+年[0-9]+月[0-9]+日') AS date,
       regexp_extract(one, '(ダート|芝):[\p{L}\p{N}_]', 1) AS race_type,
       substr(course, 1, 1) AS around,
       regexp_extract(course, '[0-9]+') AS course_len,
       regexp_extract(one, '天候:([\p{L}\p{N}_]+)', 1) AS weather,
       regexp_extract(one, '(?:ダート|芝):([\p{L}\p{N}_]+)', 1) AS ground_state,
       regexp_extract(stretch, '[\p{L}\p{N}_]+') AS race_class,
       CASE WHEN length(meeting) >= 4 THEN substr(meeting, 3, 2) ELSE '' END AS place
FROM parts
