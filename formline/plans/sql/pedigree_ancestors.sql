WITH RECURSIVE links AS (
    SELECT horse_id, parent
    FROM horse_parents UNPIVOT (parent FOR role IN (sire_id, dam_id))
    WHERE parent <> ''
), paths AS (
    SELECT horse_id, parent AS ancestor_id, 1 AS n_links FROM links
    UNION ALL
    SELECT paths.horse_id, parent, n_links + 1
    FROM paths JOIN links ON links.horse_id = ancestor_id
    WHERE n_links < 5
)
SELECT horse_id, ancestor_id, min(n_links) AS generation, count(*) AS n_paths,
       sum(pow(0.5, n_links)) AS blood_share
FROM paths
GROUP BY horse_id, ancestor_id
