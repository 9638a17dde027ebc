-- uses: dated_runners, clean_history
WITH last_of_day AS (
    SELECT * FROM clean_history
    WHERE horse_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY horse_id, date
                               ORDER BY rank DESC, prize DESC, rank_diff DESC NULLS LAST,
                                        course_len DESC NULLS LAST) = 1
)
SELECT race_id, runner.horse_id, runner.date, run.date AS prev_date,
       CAST(runner.date - run.date AS INTEGER) AS rest_days,
       run.rank AS prev_rank, run.rank_diff AS prev_rank_diff,
       runner.course_len - run.course_len AS course_len_change
FROM dated_runners AS runner
ASOF LEFT JOIN last_of_day AS run ON run.horse_id = runner.horse_id AND run.date < runner.date
