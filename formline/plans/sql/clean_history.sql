-- uses: typed_runs
SELECT * EXCLUDE (origin, scraped_at) FROM typed_runs WHERE origin = 'base'
