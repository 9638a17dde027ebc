-- The distinct entries with readable ids.
SELECT DISTINCT * FROM (
    SELECT race_date AS date,
           TRY_CAST(regexp_extract(replace(COLUMNS(['race_id', 'horse_id']), ',', ''),
                                   '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
    FROM race_entries)
WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
