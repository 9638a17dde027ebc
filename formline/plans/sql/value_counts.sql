SELECT column_name, value, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS INTEGER)
           AS position
FROM race_results UNPIVOT (value FOR column_name IN (finish, sex_age, jockey_name))
GROUP BY column_name, value
