-- Walks down from the founders, so horses on or below a loop are never reached.
WITH RECURSIVE founders AS (
    SELECT horse_id FROM horse_parents WHERE coalesce(sire_id, '') = ''
    UNION
    SELECT sire_id FROM horse_parents
    WHERE sire_id <> '' AND sire_id NOT IN (SELECT horse_id FROM horse_parents)
), descent AS (
    SELECT horse_id, horse_id AS founder_id, 0 AS depth FROM founders
    UNION ALL
    SELECT foal.horse_id, founder_id, depth + 1
    FROM descent JOIN horse_parents AS foal ON nullif(foal.sire_id, '') = descent.horse_id
)
SELECT horse_id, founder_id, depth,
       nullif(count(founder_id) OVER (PARTITION BY founder_id), 0) AS line_size,
       founder_id IS NULL AS looped
FROM horse_parents LEFT JOIN descent USING (horse_id)
