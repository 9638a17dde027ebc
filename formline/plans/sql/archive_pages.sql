SELECT kind, page_key, fetch_id, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM page_fetches
WHERE octet_length(content) > 0
WINDOW page AS (PARTITION BY kind, page_key)
QUALIFY row_number() OVER (page ORDER BY fetched_at, fetch_id)
        = CASE WHEN kind = 'result' THEN 1 ELSE count(*) OVER page END
