WITH lists AS (
    SELECT race_id, bet_type,
           regexp_extract_all(coalesce(COLUMNS(['tickets', 'payouts', 'popularities']), ''),
                              '[^ ]+')
    FROM race_payouts
), pieces AS (
    SELECT race_id, bet_type,
           unnest(tickets) AS ticket, unnest(payouts) AS payout, unnest(popularities) AS place
    FROM lists
    WHERE len(tickets) = len(payouts) AND bet_type IS NOT NULL
), numbers AS (
    SELECT bet_type, ticket,
           TRY_CAST(regexp_extract(replace(COLUMNS(['race_id', 'payout', 'place']), ',', ''),
                                   '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
    FROM pieces
)
SELECT race_id, bet_type, ticket, payout, TRY_CAST(place AS INTEGER) AS popularity
FROM numbers
WHERE race_id IS NOT NULL AND payout IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, bet_type, ticket
                           ORDER BY payout DESC, popularity NULLS LAST) = 1
