SELECT run_id, target_id, website, category, kind, page_no, url, fetched_at AS logged_at, status, error
FROM ${requests}
WHERE is_fatal
QUALIFY row_number() OVER (PARTITION BY run_id, target_id ORDER BY fetched_at, fetch_id) = 1
