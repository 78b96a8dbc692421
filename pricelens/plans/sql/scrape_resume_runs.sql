WITH visits AS (
    SELECT run_id, target_id, url, first(page_id ORDER BY fetched_at, page_id) AS page_id
    FROM product_pages
    WHERE status = 200
    GROUP BY ALL
), clearings AS (
    SELECT target_id, run_id
    FROM (SELECT target_id, run_id FROM fetch_log UNION SELECT target_id, run_id FROM product_pages)
    JOIN ${run_status} USING (run_id)
    WHERE clear_cache
), stays AS (
    SELECT entry.target_id, url, entry.run_id AS entered_in, min(clearing.run_id) AS cleared_after
    FROM ${cache_entries} AS entry
    LEFT JOIN clearings AS clearing
        ON clearing.target_id = entry.target_id AND (entry.run_id IS NULL OR clearing.run_id >= entry.run_id)
    GROUP BY ALL
)
SELECT
    *,
    if(EXISTS (
        SELECT 1 FROM stays
        WHERE stays.target_id = visits.target_id AND stays.url = visits.url
          AND coalesce(entered_in < run_id, true) AND coalesce(run_id <= cleared_after, true)
    ), 'skipped', 'read') AS outcome
FROM visits
