-- uses: training_features
SELECT race_id, horse_id, rank_5races, prize_5races,
       count(rank_5races) OVER field AS n_with_form,
       CASE WHEN rank_5races IS NOT NULL
            THEN CAST(rank() OVER (field ORDER BY round(rank_5races, 6) NULLS LAST) AS INTEGER)
       END AS form_position,
       prize_5races / nullif(avg(prize_5races) OVER field, 0) AS prize_ratio
FROM training_features
WINDOW field AS (PARTITION BY race_id)
