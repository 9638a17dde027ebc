-- uses: dated_runners
SELECT race_id, horse_id, date, CAST(rank = 1 AS INTEGER) AS target,
       CASE WHEN date < DATE '2023-10-01' THEN 'train' ELSE 'test' END AS split
FROM dated_runners
