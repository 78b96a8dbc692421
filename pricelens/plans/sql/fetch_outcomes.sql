SELECT
    run_id, target_id, website, category, kind, page_no, url, n_attempts, outcome,
    status AS last_status, error AS last_error, fetched_at AS ended_at
FROM ${requests}
