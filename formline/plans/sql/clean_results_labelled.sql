-- uses: result_lines
SELECT line_id, raw.race_id, rank, wakuban, umaban, horse_name, typed.impost, jockey_name,
       tansho_odds, typed.popularity, nullif(substr(sex_age, 1, 1), '') AS sex,
       age, weight, weight_diff
FROM race_results AS raw JOIN result_lines AS typed USING (line_id)
WHERE regexp_full_match(finish, '[0-9]{1,9}')
