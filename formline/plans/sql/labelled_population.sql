-- What the streaming join of results and headers holds once both have arrived.
-- uses: dated_runners
SELECT race_id, horse_id, date, line_id, rank, CAST(rank = 1 AS INTEGER) AS target
FROM dated_runners
