SELECT
    run_id, min(website) AS website, count(DISTINCT target_id) AS n_targets,
    count(DISTINCT target_id) FILTER (is_fatal) AS n_failed_targets,
    min(started_at) AS started_at, max(fetched_at) AS ended_at, NOT bool_or(is_fatal) AS clear_cache
FROM ${requests}
GROUP BY run_id
