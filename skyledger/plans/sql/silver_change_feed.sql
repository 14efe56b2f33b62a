WITH loaded AS (${bronze_to_silver}),
    gone AS (FROM silver_observations EXCEPT FROM loaded),
    come AS (FROM loaded EXCEPT FROM silver_observations)
SELECT 'update_preimage' AS change_type, * FROM gone
UNION ALL
SELECT 'update_postimage', * FROM come SEMI JOIN gone USING (name, last_updated_epoch)
UNION ALL
SELECT 'insert', * FROM come ANTI JOIN gone USING (name, last_updated_epoch)
