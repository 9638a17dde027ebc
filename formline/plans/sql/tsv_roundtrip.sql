SELECT nullif(race_id, '') AS race_id, nullif(title, '') AS title,
       nullif(info1, '') AS info1, nullif(info2, '') AS info2, scraped_at
FROM race_headers
