-- uses: entries, clean_refresh
SELECT entries.*,
       CAST(row_number() OVER (PARTITION BY entries.date, race_id, entries.horse_id
                               ORDER BY run.date DESC, rank DESC, prize DESC) AS INTEGER)
           AS recency,
       run.date AS date_horse,
       CAST(entries.date - run.date AS INTEGER) AS days_before,
       rank, prize
FROM entries
JOIN clean_refresh AS run ON run.horse_id = entries.horse_id AND run.date < entries.date
