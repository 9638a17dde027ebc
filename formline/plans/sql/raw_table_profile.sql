WITH cells AS (
    SELECT 'race_results' AS table_name, column_name, cell
    FROM race_results
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, scraped_at))))
    UNION ALL
    SELECT 'race_headers' AS table_name, column_name, cell
    FROM race_headers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (scraped_at))))
    UNION ALL
    SELECT 'horse_runs' AS table_name, column_name, cell
    FROM horse_runs
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (scraped_at))))
)
SELECT table_name, column_name,
       count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR cell = '') AS n_missing,
       count(*) FILTER (cell <> '') AS n_filled,
       count(*) FILTER (regexp_full_match(replace(cell, ',', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *'))
           AS n_numbers,
       CASE WHEN n_filled = 0 THEN 'empty'
            WHEN n_numbers < n_filled THEN 'text'
            WHEN bool_or(contains(cell, '.')) THEN 'float'
            ELSE 'integer' END AS inferred_type
FROM cells
GROUP BY table_name, column_name
