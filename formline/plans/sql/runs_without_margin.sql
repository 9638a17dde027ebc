-- uses: clean_refresh
SELECT * FROM clean_refresh WHERE rank_diff IS NULL
