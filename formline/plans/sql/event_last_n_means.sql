WITH pairs AS (
    SELECT asked.*, CASE WHEN isfinite(value) THEN value END AS amount,
           row_number() OVER (PARTITION BY asked.user_id, asked.ts
                              ORDER BY events.ts DESC, amount DESC NULLS LAST) AS recency
    FROM (SELECT DISTINCT user_id, ts FROM events) AS asked
    JOIN events ON events.user_id = asked.user_id AND events.ts < asked.ts
), means AS (
    SELECT user_id, ts, count(*) AS n_earlier,
           avg(amount) FILTER (recency <= 3) AS value_3,
           avg(amount) FILTER (recency <= 10) AS value_10
    FROM pairs
    GROUP BY user_id, ts
)
SELECT event_id, user_id, ts, coalesce(n_earlier, 0) AS n_earlier, value_3, value_10
FROM events LEFT JOIN means USING (user_id, ts)
