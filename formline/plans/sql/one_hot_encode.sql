-- uses: clean_results_labelled
SELECT line_id, column_name || '_' || value AS indicator,
       CAST(dense_rank() OVER (ORDER BY column_name, value) - 1 AS INTEGER) AS indicator_idx
FROM clean_results_labelled UNPIVOT (value FOR column_name IN (jockey_name, sex))
