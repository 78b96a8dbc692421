-- The runs after which a target's cache is emptied.
SELECT DISTINCT target_id, run_id FROM fetch_log JOIN ${run_status} USING (run_id) WHERE clear_cache
