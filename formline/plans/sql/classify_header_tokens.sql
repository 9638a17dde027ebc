WITH lists AS (
    SELECT race_id, regexp_extract_all(concat_ws(' ', info1, info2), '[\p{L}\p{N}_]+') AS tokens
    FROM race_headers
), placed AS (
    SELECT race_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists
)
SELECT race_id,
       arg_max(CASE WHEN token LIKE '%障%' THEN '障害' ELSE token END, place)
           FILTER (token IN ('芝', 'ダート') OR token LIKE '%障%') AS race_type,
       arg_max(regexp_extract(token, '[0-9]+'), place) FILTER (token LIKE '%m%') AS course_len,
       arg_max(token, place) FILTER (token IN ('良', '稍重', '重', '不良')) AS ground_state,
       arg_max(token, place) FILTER (token IN ('曇', '晴', '雨', '小雨', '小雪', '雪')) AS weather,
       arg_max(token, place) FILTER (token LIKE '%年%') AS date
FROM lists LEFT JOIN placed USING (race_id)
GROUP BY race_id
HAVING count(*) FILTER (token LIKE '%m%' AND NOT regexp_matches(token, '[0-9]')) = 0
