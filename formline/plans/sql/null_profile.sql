-- uses: clean_results, clean_race_info, clean_history
WITH cells AS (
    SELECT 'clean_results' AS table_name, *
    FROM (SELECT COLUMNS(*) IS NULL FROM clean_results)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clean_race_info' AS table_name, *
    FROM (SELECT COLUMNS(*) IS NULL FROM clean_race_info)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clean_history' AS table_name, *
    FROM (SELECT COLUMNS(*) IS NULL FROM clean_history)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_null,
       n_null / n_rows AS null_share
FROM cells
GROUP BY table_name, column_name
