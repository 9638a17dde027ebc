-- uses: clean_results_labelled, classify_header_tokens
SELECT results.*, race_type, course_len, ground_state, weather,
       CAST(try_strptime(regexp_extract(date, '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$'),
                         '%Y年%m月%d日') AS DATE) AS date
FROM clean_results_labelled AS results JOIN classify_header_tokens USING (race_id)
