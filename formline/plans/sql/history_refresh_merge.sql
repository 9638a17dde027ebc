-- uses: typed_runs
WITH refreshed AS (
    SELECT TRY_CAST(regexp_extract(replace(horse_id, ',', ''),
                                   '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id
    FROM horse_runs_refresh
)
SELECT * EXCLUDE (scraped_at) FROM typed_runs
WHERE horse_id IS NOT NULL
  AND (origin = 'refresh' OR NOT EXISTS (FROM refreshed WHERE id = horse_id))
