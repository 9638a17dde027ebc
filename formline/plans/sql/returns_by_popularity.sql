-- uses: runners, clean_payouts
WITH bets AS (
    SELECT bet_type, runners.popularity,
           max(payout) FILTER (ticket = CAST(umaban AS VARCHAR)) AS won
    FROM runners JOIN clean_payouts USING (race_id)
    WHERE bet_type IN ('単勝', '複勝') AND umaban IS NOT NULL AND runners.popularity IS NOT NULL
    GROUP BY race_id, horse_id, bet_type, runners.popularity
)
SELECT bet_type, popularity, count(*) AS n_bets, count(won) AS n_hits,
       CAST(coalesce(sum(won), 0) AS BIGINT) AS total_payout,
       total_payout / (100 * n_bets) AS return_rate
FROM bets
GROUP BY bet_type, popularity
