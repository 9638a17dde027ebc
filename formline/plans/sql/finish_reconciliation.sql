WITH finishes AS (
    SELECT 'race_results' AS table_name, finish FROM race_results
    UNION ALL
    SELECT 'horse_runs', finish FROM horse_runs
), tallies AS (
    SELECT table_name, 1 AS n,
           CASE WHEN finish IS NULL OR finish = '' THEN 'missing'
                WHEN regexp_full_match(finish, '[0-9]{1,9}') THEN 'digits'
                WHEN TRY_CAST(regexp_extract(replace(finish, ',', ''),
                                             '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER)
                     IS NOT NULL THEN 'other_number'
                WHEN regexp_matches(finish, '[0-9]') THEN 'has_digit'
                ELSE 'no_digit' END AS category
    FROM finishes
    UNION ALL
    SELECT table_name, 0, unnest(['missing', 'digits', 'other_number', 'has_digit', 'no_digit'])
    FROM (VALUES ('race_results'), ('horse_runs')) AS names (table_name)
)
SELECT table_name, category, CAST(sum(n) AS BIGINT) AS n_rows FROM tallies GROUP BY ALL
