-- uses: clean_history
SELECT horse_id,
       CAST(row_number() OVER (PARTITION BY horse_id ORDER BY date DESC, rank DESC, prize DESC)
            AS INTEGER) AS recency,
       date, rank, prize
FROM clean_history
WHERE horse_id IS NOT NULL AND date IS NOT NULL
QUALIFY recency <= 5
