-- uses: last_n_form, result_lines, typed_runs
WITH runs AS (
    SELECT horse_id,
           min(date) FILTER (scraped_at < '2024-06-13') AS first_early_run,
           min(date) FILTER (scraped_at >= '2024-06-13') AS first_late_run
    FROM typed_runs
    WHERE origin = 'base'
    GROUP BY horse_id
), early_starts AS (
    SELECT DISTINCT typed.race_id, typed.horse_id, true AS was_known
    FROM result_lines AS typed
    JOIN race_results AS raw USING (line_id)
    JOIN race_headers AS heading
      ON TRY_CAST(regexp_extract(heading.race_id, '^[0-9]{12}$') AS BIGINT) = typed.race_id
    WHERE raw.scraped_at < '2024-06-13' AND heading.scraped_at < '2024-06-13'
)
SELECT last_n_form.*,
       CASE WHEN (was_known AND first_early_run < date) IS NOT TRUE THEN 'added'
            WHEN first_late_run < date THEN 'revised'
            ELSE 'kept' END AS change
FROM last_n_form JOIN runs USING (horse_id) LEFT JOIN early_starts USING (race_id, horse_id)
