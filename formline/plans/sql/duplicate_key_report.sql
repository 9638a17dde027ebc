-- uses: clean_results, clean_history
SELECT 'clean_results' AS table_name, race_id, horse_id, CAST(NULL AS DATE) AS date,
       count(*) - 1 AS n_duplicates, count(DISTINCT clean_results) AS n_versions
FROM clean_results GROUP BY race_id, horse_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_history', NULL, horse_id, date, count(*) - 1, count(DISTINCT clean_history)
FROM clean_history GROUP BY horse_id, date HAVING count(*) > 1
