-- The last attempt of each request, with what became of the request.
SELECT
    *,
    (kind = 'search' AND outcome != 'ok')
        OR (kind = 'product' AND website = 'site_a' AND outcome = 'gave_up') AS is_fatal
FROM (
    SELECT
        *, count(*) OVER request AS n_attempts, min(fetched_at) OVER request AS started_at,
        CASE WHEN bool_or(status = 200) OVER request THEN 'ok'
             WHEN min(status) OVER request < 400 THEN 'not_200'
             ELSE 'gave_up' END AS outcome
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW request AS (PARTITION BY run_id, target_id, website, category, kind, page_no, url)
    QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
