-- uses: result_lines
SELECT line_id, column_name, raw_value
FROM race_results AS raw JOIN result_lines AS typed USING (line_id),
     LATERAL (VALUES ('umaban', horse_no, umaban IS NULL),
                     ('wakuban', bracket, wakuban IS NULL),
                     ('tansho_odds', win_odds, tansho_odds IS NULL),
                     ('popularity', raw.popularity, typed.popularity IS NULL),
                     ('impost', raw.impost, typed.impost IS NULL),
                     ('age', sex_age, age IS NULL),
                     ('weight', body_weight, weight IS NULL),
                     ('weight_diff', body_weight, weight_diff IS NULL))
         AS cells (column_name, raw_value, is_unreadable)
WHERE is_unreadable
