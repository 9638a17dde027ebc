WITH lookups AS (
    SELECT 'sex' AS dict_name, substr(sex_age, 1, 1) AS label_text FROM race_results
    UNION ALL SELECT 'race_type', substr(distance, 1, 1) FROM horse_runs
    UNION ALL SELECT 'weather', weather FROM horse_runs
    UNION ALL SELECT 'ground_state', going FROM horse_runs
)
SELECT dict_name, label_text, code, count(*) AS n_rows
FROM lookups LEFT JOIN code_labels USING (dict_name, label_text)
WHERE label_text <> ''
GROUP BY ALL
