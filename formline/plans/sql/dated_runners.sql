-- The runners of dated races, with their race's columns.
-- uses: runners, clean_race_info
SELECT * FROM runners JOIN clean_race_info USING (race_id) WHERE date IS NOT NULL
