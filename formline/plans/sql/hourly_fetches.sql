-- What the crawl monitor holds once all downloads have arrived.
SELECT kind, CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS hour_start,
       count(*) AS n_fetches,
       count(*) FILTER (content IS NULL OR octet_length(content) = 0) AS n_empty,
       CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes
FROM page_fetches
GROUP BY kind, hour_start
