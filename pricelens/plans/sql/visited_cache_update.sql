SELECT DISTINCT target_id, url
FROM ${cache_entries} AS entry
WHERE NOT EXISTS (
    SELECT 1 FROM ${cache_clearings} AS clearing
    WHERE clearing.target_id = entry.target_id AND (entry.run_id IS NULL OR clearing.run_id >= entry.run_id)
)
